"""Topic discovery and question routing for forum archives on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle executor-side helpers by value so that they ship with each task. Executors then need only
# NumPy and PyArrow, not a copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
