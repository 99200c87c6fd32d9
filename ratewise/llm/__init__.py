"""Preparation of text corpora for language-model training: extraction, filters, dedup, mixing."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
