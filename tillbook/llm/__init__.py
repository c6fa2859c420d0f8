"""Text corpus preparation for language model training: cleaning, deduplication, mixing, packing and storage."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
