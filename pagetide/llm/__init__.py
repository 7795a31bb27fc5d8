"""Operators that prepare language model training data from a text corpus.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Operators return every input row with result columns added. These overwrite input columns of the
  same name; all other columns pass through, regardless of name.
- Null text is treated as empty, null is a valid ID, and empty input produces empty output.
- Duplicate rows get identical results, and rows that share only an ID each get their own result.
- Each text is processed whole. Task memory scales with the longest text, not with the table size.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
