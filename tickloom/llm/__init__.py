"""Operators that prepare text corpora for training language models.

Operators take *documents*: a DataFrame with an integer ``doc_id``, a string ``text`` and any other
columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Rows with the same ``doc_id`` and text are one document and get the same result. Rows with
  different text are distinct documents, even if their ids are equal or null.
- Other columns pass through, but are overwritten by any output column with the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
