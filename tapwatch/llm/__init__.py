"""Operators that prepare text corpora for training language models.

Each operator takes and returns DataFrames and keeps no state between calls.
``tapwatch.llm.queries`` applies the operators to whole tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their tasks, so the package
# only has to be importable on the Spark driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
