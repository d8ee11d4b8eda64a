"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors with their code, so that a cluster needs no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
