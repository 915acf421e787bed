"""Preparing text collections for language-model training, as Spark jobs.

Each module holds one operation over tables of documents, pages or
conversations; ``queries`` applies them to a folder of tables with production
settings. Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Tasks receive these functions themselves, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
