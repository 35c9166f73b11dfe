"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with at least ``doc_id`` and ``text``. They
handle edge cases consistently. Null text is treated as empty. Each row is a separate document, even if
its id is null or duplicated. Empty input produces empty output. Other columns pass through unchanged,
except that an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
