"""Operators that turn raw documents and their embeddings into training data for language models.

Spark handles partitioning and shuffling, while NumPy performs the computation within each task.

Text operators take a DataFrame with ``doc_id`` and ``text``; vector operators take one with
``vec_id`` and ``embedding``. Other columns are not read, so they may contain nulls and cannot cause
name collisions. Rows with a null ID are ignored, and text is never truncated. Each operator
documents how it handles other edge cases.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
