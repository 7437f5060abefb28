"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, each returns one row per input row, including duplicates and null ids; treats
null text as empty; returns an empty result for empty input; and ignores extra columns of any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
