"""Text preprocessing for language model training: filtering, deduplication, packing and formatting.

Documents are DataFrame rows with an integer ``doc_id`` and a string ``text``. Nothing else in the library
depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
