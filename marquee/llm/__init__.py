"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with the plan, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
