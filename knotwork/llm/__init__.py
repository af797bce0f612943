"""Operators that turn raw documents, web pages and chats into training data for language models.

Documents are DataFrames with an integer `doc_id` and a string `text`. Unless an operator documents
otherwise, null text is treated as empty, null ids are valid and sort last, each input row produces
its own result, other columns are ignored regardless of name, and empty input yields empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
