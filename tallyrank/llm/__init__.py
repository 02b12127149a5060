"""Operators that prepare text for language model training. No other package depends on them.

This package's NumPy code is pickled by value and shipped with each task, so executors need only
NumPy, pandas, PyArrow and zstandard installed, not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
