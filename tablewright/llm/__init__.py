"""Operators for preparing language-model training data.

Each module holds one operator as functions from DataFrames to DataFrames; ``jobs`` applies them to
the tables of a data folder. Functions that run inside Python workers are sent by value, so
executors need numpy and pyarrow but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
