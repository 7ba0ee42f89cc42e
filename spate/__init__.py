"""Spate: elevation rasters and flood analytics on Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
