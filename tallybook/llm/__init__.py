"""Text and embedding preprocessing for language model training.

Operators take DataFrames and the names of the columns they need. They read only those columns, so extra
input columns never collide with internal column names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
