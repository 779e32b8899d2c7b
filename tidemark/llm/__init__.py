"""Preparation of text corpora for language-model training.

Functions of this subpackage that run in Python workers travel with the job,
so executors need Spark's Python environment but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
