"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Reporting operators return only the ID and their computed columns, regardless of other input columns. Operators that
filter or rewrite rows preserve the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
