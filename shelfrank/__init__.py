"""Two-stage e-commerce recommendations on Spark, from click log to monitored top-k lists."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
