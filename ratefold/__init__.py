"""Rating analytics and rating prediction as PySpark jobs."""

import sys

from pyspark import cloudpickle

from ratefold.session import build_session

__all__ = ["build_session"]

# Pickle the few NumPy steps by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
