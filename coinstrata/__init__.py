"""A bronze, silver and gold lakehouse for coin market data on PySpark."""

import sys

from pyspark import cloudpickle

from coinstrata.sources.lake import Lake

__all__ = ["Lake"]

# Pickle the few executor-side functions by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
