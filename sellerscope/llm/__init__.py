"""Operators that prepare text corpora for language-model training.

Functions that run inside Spark tasks are shipped with the task, so the package
itself is only needed where the driver program runs.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
