"""Corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Both may contain
duplicates and nulls. Operators that return documents pass other columns through, except that an output
column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

from plinth import errors

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
