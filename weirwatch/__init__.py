"""Train, serve and monitor attack detectors for a water plant's sensor records on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few functions that run inside tasks, so executors need NumPy and
# PyArrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
