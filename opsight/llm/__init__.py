"""Corpus preparation for language-model training: filtering, de-duplication,
mixing, tokenising and scoring of document tables.

Functions that run on executors are shipped by value, so workers need Python,
numpy and pyarrow but no installation of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
