"""Corpus preprocessing for language models: deduplication, filtering, archives and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle the batch functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
