"""Text corpus preparation for language-model training: scoring, filtering, mixing and packing.

Nothing else in the library depends on this package. See :mod:`tickerloom.llm.corpus` for the
conventions shared by all its operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
