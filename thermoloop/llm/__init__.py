"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to a folder of tables. Nothing else in the library
imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions sent to the executors carry their code along, so that workers need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
