"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and returns one; ``rollbook.llm.queries`` applies them to a directory
of tables. Operators that add columns overwrite any input column of the same name and pass all
other columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
