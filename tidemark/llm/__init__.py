"""Operators for preparing language-model training data at scale."""

import sys

from pyspark import cloudpickle

# Tasks carry the functions they run, so executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
