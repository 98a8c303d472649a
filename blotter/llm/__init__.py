"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with `doc_id` and `text` columns; a few operators also use `lang` and `source`. Every operator
named `with_...` or `without_...` returns one row per input row. It overwrites only the columns listed in its
docstring and preserves all others, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
