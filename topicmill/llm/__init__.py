"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with ``doc_id`` and ``text``. Reporting operators return only the
columns they compute; operators that filter or rewrite documents preserve all input columns.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
