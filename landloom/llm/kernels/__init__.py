"""The routines that run inside tasks, each on one slice of rows or one block of bounded size.

They travel with the task, so executors need the third-party packages but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
