"""Prepare a text corpus for training a language model: extract, filter, dedup, mix and encode.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and only needs installing on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
