"""Operators that turn a table of documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed. Functions wrapped in
# `functools.cache` are still pickled by reference, so task code must not refer to them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
