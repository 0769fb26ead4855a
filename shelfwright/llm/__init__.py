"""Text preparation for language-model training: extraction, filtering, deduplication, scoring, search and mixing.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import shelfwright

# Pickle task functions by value, so executors need NumPy and Arrow but do not need this library installed.
cloudpickle.register_pickle_by_value(shelfwright)
