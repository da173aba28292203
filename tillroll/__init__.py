"""Retail analytics on Spark: from invoice lines to segments, forecasts, churn and reorders."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
