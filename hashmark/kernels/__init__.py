"""NumPy kernels that run inside Spark tasks, on one batch of rows at a time.

They import nothing else from this package and are pickled by value, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
