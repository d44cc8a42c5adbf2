"""Prepare text for training language models: filter, deduplicate, score, search, mix, tokenize and pack.

Nothing else in the library depends on this subpackage. Its ``README.md`` describes the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
