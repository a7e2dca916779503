"""Operators that turn a raw text corpus into training data for language models.

Operators take *documents*, a DataFrame with ``doc_id`` and ``text``, and read ``lang`` or ``source`` only
where documented. Unless stated otherwise:

* null text is treated as empty, and texts are never truncated;
* duplicate rows are not removed, so each gets a result;
* empty input returns an empty result with the usual schema;
* functions that filter or replicate documents preserve all columns, and functions that add columns
  overwrite existing columns of the same name.

Each ``run_*`` function applies one operator to the tables in a directory. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialise the code with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
