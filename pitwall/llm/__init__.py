"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out) and, at its end, a ready-to-run job of ``(spark, data_dir)``
over the ``documents``, ``labels`` or ``embeddings`` tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the executors by value, so it needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
