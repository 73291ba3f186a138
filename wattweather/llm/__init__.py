"""Operations that prepare text corpora for training language models.

Functions that run in Python workers are sent with their code, so executors
need NumPy, pandas and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
