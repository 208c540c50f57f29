"""Python kernels that run inside tasks, on Arrow batches grouped and sized by Spark."""

import sys

from pyspark import cloudpickle

# Pickle kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
