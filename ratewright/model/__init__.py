"""Sequence forecasting model. Spark prepares, groups and averages data; NumPy runs the numerical code in tasks."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy and PyArrow installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
