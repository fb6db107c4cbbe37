"""Operators that prepare text for training language models; nothing else here uses them."""

import sys

from pyspark import cloudpickle

# Tasks get these functions with the job itself, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
