"""Operators that prepare text corpora for training language models. Nothing else in the library imports them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship it with tasks, so executors need only NumPy, PyArrow and the tokenizer libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
