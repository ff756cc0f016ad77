"""Executor-side Python kernels for the corpus operators. Each call processes a bounded amount of data.

The package is pickled by value and shipped with each task, so executors need its third-party dependencies but do
not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
