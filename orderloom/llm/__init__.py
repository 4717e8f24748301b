"""Prepare text corpora for language model training: filtering, deduplication, mixing, encoding and archiving.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Operators that add columns overwrite
input columns of the same name and pass all others through. ``plans`` provides a predefined pipeline per operator.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
