"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel to the executors with the job, so that those need only the libraries.
register_pickle_by_value(sys.modules[__name__])
