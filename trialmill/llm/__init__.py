"""Operators that prepare a text corpus for training language models.

Documents are rows with a long `doc_id` and a string `text`; embeddings have a long `vec_id` and
an array `embedding`. Nothing else in trialmill depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
