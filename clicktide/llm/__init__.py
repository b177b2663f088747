"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package. ``documents`` defines the shared handling of
edge-case input, and ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
