"""Retail transaction analytics and product recommendation on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy routines by value so that executors do not need this package installed.
# Task code should import functions by name, because referencing a module would serialize all of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
