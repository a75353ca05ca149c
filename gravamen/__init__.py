"""Complaint risk analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run on executors are serialized with each task and
# the package doesn't need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
