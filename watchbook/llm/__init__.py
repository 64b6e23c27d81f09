"""Prepare a text corpus for training: filtering, deduplication, mixing and token output."""

import sys

from pyspark import cloudpickle

# Pickle this code by value so it ships with task closures and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
