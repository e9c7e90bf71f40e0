"""Operators for preparing large text corpora for model training.

Functions of this package that run inside Python workers are sent to them by
value, so a cluster needs no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
