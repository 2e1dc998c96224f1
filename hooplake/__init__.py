"""A medallion (Bronze, Silver, Gold) data lake for basketball statistics, built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
