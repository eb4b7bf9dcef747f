"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a DataFrame of documents (``doc_id``, ``text`` and any other
columns); ``queries`` applies them to whole tables and returns one digest row per document.

The functions that run inside tasks travel with their code, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
