"""Text preprocessing for language model training: filtering, deduplication, tokenization and packing.

The operators take and return DataFrames. ``queries`` applies each of them to the standard tables. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle these functions by value so that executors need only the third-party libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
