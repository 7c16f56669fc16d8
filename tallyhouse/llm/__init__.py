"""Text preprocessing for LLM training: filtering, cleaning, deduplication, mixing and packing.

Operators take DataFrames with an integer ``doc_id`` column and a string ``text`` column. They read
only the columns listed in their docstrings, so additional columns can have any name. The banking
library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
