"""Operators that turn a raw text corpus into training data for language models.

A documents table has an integer `doc_id` and a string `text`. Extra columns are allowed: an operator either drops
them or passes them through, and overwrites one only if it outputs a column with the same name.
A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
