"""Text preprocessing for language model training: filtering, deduplication, mixing and encoding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, text is never truncated, and empty input
produces empty output. Additional columns may have any name: operators that report on documents
ignore them, and operators that filter documents pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
