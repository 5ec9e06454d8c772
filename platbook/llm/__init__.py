"""Operators that turn a text corpus into training data for language models.

Each module implements one DataFrame-to-DataFrame operator; ``jobs`` applies them to the tables in a corpus
directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
