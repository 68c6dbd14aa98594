"""Preparation of text corpora for language-model training: cleaning, filtering, scoring and tokenising."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
