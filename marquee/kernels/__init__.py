"""NumPy kernels that process one matrix block per task, taking Arrow tables and returning an Arrow table.

Spark has no distributed matrix multiplication that keeps only the top k results per row, or that multiplies a sparse
matrix by a tall dense one. Spark still partitions the matrices into bounded-size blocks, distributes them and merges
the results; see ``operators.tiles`` and ``operators.factorization``.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
