"""Operators that turn a text corpus into training data for language models.

Every operator takes DataFrames and returns DataFrames; each module also holds the job
that applies its operator to the tables below a folder.  Functions that run inside tasks
are pickled by value, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
