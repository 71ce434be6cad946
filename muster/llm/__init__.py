"""Operators that prepare a text corpus for language-model training.

Functions that run in Python on the executors are shipped there by value,
so a cluster needs numpy, pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
