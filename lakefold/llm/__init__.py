"""Preparing text corpora for language-model training: filters, deduplication, scoring, sharding and packing.

Functions that run in Python workers travel to them by value, so the workers need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
