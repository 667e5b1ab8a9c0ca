"""Operators for preparing text corpora: cleaning, matching, scoring and mixing documents."""

import sys

from pyspark import cloudpickle

# Functions of this package run on executors; they travel with the job, so it needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
