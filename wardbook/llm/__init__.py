"""Operators that prepare text corpora for language-model training.

Functions that run in worker processes travel with their tasks, so executors need
no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
