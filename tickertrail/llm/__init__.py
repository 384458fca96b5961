"""Prepare text for training language models: filter, deduplicate, decontaminate, mix, shard.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise:

- each input row produces one output row, so duplicate rows produce duplicate results and an empty
  input produces an empty output;
- null text is treated as empty, and text is never truncated;
- other columns pass through, but an output column overwrites an input column of the same name;
- a row with a null ``doc_id`` is never compared with other documents.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
