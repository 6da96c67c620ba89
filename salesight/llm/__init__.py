"""Preparing text corpora for language-model training, as Spark jobs.

The helpers that run inside Python tasks travel with the job, so executors
need only the libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
