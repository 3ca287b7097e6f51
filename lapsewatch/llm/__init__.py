"""Operators that turn a web crawl into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed. Anything a task uses must be
# imported by name: referencing a whole module would pull in the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
