"""Operators that prepare a text corpus for training a language model.

They take a DataFrame with `doc_id` and `text` and follow these conventions:

- Every input row is a document, even if its id is null or duplicated. Null ids sort last.
- Null text is treated as an empty string.
- Operators that add columns overwrite input columns of the same name and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
