"""Training corpus preparation: filtering, deduplication, PII replacement, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
