"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames; ``cartpulse.llm.queries`` applies
them to the stored tables.
"""

import sys

from pyspark import cloudpickle

# Ship this package's functions with the tasks that run them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
