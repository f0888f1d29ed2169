"""Operators that turn a table of documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
