"""Small NumPy routines that run inside tasks, each on one batch of rows or one block of bounded size.

They import nothing else from the library and travel with the task, so executors need only NumPy and PyArrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
