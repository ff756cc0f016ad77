"""Dense numerical kernels on Arrow tables of bounded size: the only Python code that runs on executors.

Spark handles partitioning and shuffling; each kernel call processes one chunk of the data. The package is pickled by
value with the tasks, so executors need NumPy and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
