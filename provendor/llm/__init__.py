"""Corpus preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

The operators take and return DataFrames. ``queries`` applies each of them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
