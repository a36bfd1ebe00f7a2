"""Operators that turn raw pages and documents into a training corpus for language models."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow and xxhash installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
