"""Operators that prepare a text corpus for training language models.

Document operators take a DataFrame with ``doc_id`` and ``text`` and follow these conventions:

- Each row is a document. Duplicate rows are treated like any other exact duplicate.
- Documents are ordered by ``doc_id``, nulls last, with ties broken by text.
- Null text is treated as empty, and input text is never truncated.
- Other columns are ignored, so their names cannot collide. Filters pass them through unchanged.
- Empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
