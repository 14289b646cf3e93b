"""Operators for preparing language-model training text, and the jobs that apply them.

Task code of this package travels to the executors by value, so a cluster needs
the library on Spark's driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
