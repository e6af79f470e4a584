"""Operators that prepare text for training language models. Nothing else in the library depends on them.

A *documents* DataFrame has the columns `doc_id` and `text`. Both may contain nulls and duplicates, and additional
columns may have any name. Reports identify a document by `doc_id` and `text_hash`; see `documents.row_key`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
