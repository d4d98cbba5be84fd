"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Python workers get the functions of this package by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
