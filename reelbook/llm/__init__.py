"""Text corpus preparation for training language models.

The operators filter, deduplicate, mix, format and pack documents. They take DataFrames with an
integer ``doc_id`` and a ``text`` column. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
