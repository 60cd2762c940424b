"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Python code that runs inside
tasks is shipped to the executors by value, so they need only the third-party
libraries an operator names, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
