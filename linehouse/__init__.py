"""A lakehouse for bookmaker prices that builds warehouse tables and market analytics from raw feed documents."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so the package does not
# have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
