"""Locate and broadcast the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from tractloom.errors import InputError

_MAX_VOCABULARY_BYTES = 256 << 20


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast[str]:
    """Broadcast a vocabulary file's contents, so executors do not need a local copy.

    If no path is given, read ``default_name`` from the directory set in TOKENIZER_DIR.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"give the path of a vocabulary file, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise InputError(f"{file} is too large to be a vocabulary")
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))
