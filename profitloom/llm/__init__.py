"""Corpus preparation for language model training: extraction, cleaning, deduplication and packing."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the third-party libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
