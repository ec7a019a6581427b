"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator reads the `doc_id` and `text` columns, treats null text
as empty, processes each text without truncation, ignores all other columns regardless of name,
produces duplicate results for duplicate rows, treats a null `doc_id` like any other ID, and returns
empty output for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
