"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator: DataFrames in, DataFrame out. Text work runs in
Arrow batches inside Spark tasks. The functions that run there are shipped by
value, so executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
