"""PySpark jobs for a bank's nightly warehouse load and card-fraud screening."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value, so executors need dependencies such as pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
