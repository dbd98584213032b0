"""Market time series on Spark: feed ingestion, indicators, direction models and weekly calls."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
