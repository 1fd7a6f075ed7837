"""Text corpus preparation for language model training.

The operators take and return DataFrames. Unless documented otherwise, each preserves all input rows
and columns and adds its own columns, overwriting input columns of the same name. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

from tallyfold import errors

# Pickle this package by value so executors need only NumPy, pandas, PyArrow and xxhash installed.
# The errors module is included because the settings classes reference it.
for module in (sys.modules[__name__], errors):
    cloudpickle.register_pickle_by_value(module)
