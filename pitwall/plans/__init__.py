"""Composed jobs: backfill collection, staging, publishing and refresh cycles."""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the executors by value, so it needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
