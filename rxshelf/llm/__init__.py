"""Text preprocessing for language model training. Nothing else in the library depends on it."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
