"""Document embeddings on Spark: text preparation, paragraph-vector training and evaluation."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so executors only need NumPy and PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
