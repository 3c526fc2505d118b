"""Custom exceptions raised by jobs."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class InputError(ValueError):
    """Raised for invalid input. The message identifies the input and the problem."""


@contextmanager
def raising_input_errors() -> Iterator[None]:
    """Unwrap a Python worker's ``InputError`` from the Spark job failure and re-raise it."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        if match := re.search(rf"\b{InputError.__name__}: (.*)", str(exc)):
            raise InputError(match[1]) from exc
        raise
