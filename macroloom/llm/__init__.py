"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns. Other columns are passed through, unless
an output column of the same name overwrites them. ``macroloom.llm.jobs`` applies the operators to
the tables in a directory. Nothing else in macroloom depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
