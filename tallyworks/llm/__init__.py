"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Operators take a DataFrame with ``doc_id`` and
``text`` columns. They process texts without truncation, limited only by task memory, treat null
text as empty, return no rows for empty input, and ignore or pass through extra columns of any name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
