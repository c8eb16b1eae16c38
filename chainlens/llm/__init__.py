"""Corpus preparation for language-model training.

Each module holds one operator over a table of documents, conversations or
vectors: quality and language scoring, duplicate and leak detection, chat
formatting, source mixing, sharding and exact vector search.  ``queries``
applies each one to a folder of exported tables.

Rules that hold for every operator: columns it adds replace input columns of
the same name, other columns pass through, an empty table gives an empty
result, and a null text counts as an empty one unless the operator says more.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, which don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
