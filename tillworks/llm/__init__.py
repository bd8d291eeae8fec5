"""Operators that prepare a text corpus for training language models.

Each operator documents its required input columns, usually `doc_id` and `text`. Other columns
are ignored or passed through, regardless of their names. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors only need this package's dependencies, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
