"""Text corpus preparation for language model training: filter, deduplicate, scrub and pack.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in
the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
