"""Operators that turn a raw corpus into training data for language models.

Each module defines one operator that takes DataFrames and column names; `queries` applies them to a
directory of tables. `kernels` contains the vectorized code that some operators run on executors.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
