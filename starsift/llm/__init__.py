"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. The rest of the library does
not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
