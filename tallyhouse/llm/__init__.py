"""Prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` and a ``text``, and embeddings are rows with a ``vec_id`` and
an ``embedding``. Other columns, regardless of name, are ignored or passed through unchanged. Empty
input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
