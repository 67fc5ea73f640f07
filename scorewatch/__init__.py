"""Propensity scoring and model monitoring on PySpark.

``operators`` and ``models`` take and return DataFrames. ``plans`` and ``streaming`` compose them
into jobs that read from a data directory and write to a workspace.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
