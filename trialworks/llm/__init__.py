"""Prepare text corpora for language-model training: scoring, cleaning, mixing and packing.

Operators that add columns overwrite existing columns of the same name and preserve all others.
Input columns never collide with internal temporary columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
