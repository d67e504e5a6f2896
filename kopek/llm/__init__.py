"""Operators that prepare a text corpus for training language models.

Each module holds one operator on DataFrames of documents and one function
``(spark, folder)`` that applies it to the ``documents`` or ``pages`` table of
a folder.  Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their tasks, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
