"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Most operators return their input rows with result columns added. An input column with the same name as a result
column is overwritten; all other columns pass through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
