"""Spark jobs that turn yearly tract estimates into map-ready regional rent series."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
