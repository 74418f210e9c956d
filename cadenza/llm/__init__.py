"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents, pages or conversations;
`corpus_pipeline.py` beside the package chains five of them. Functions that run inside
tasks are sent to the executors by value, so these need NumPy, PyArrow and the libraries
an operator names, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
