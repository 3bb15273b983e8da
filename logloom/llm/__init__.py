"""Operators that prepare a text corpus for training: deduplicate, identify, scrub, decontaminate, mix and archive."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so they ship with each task and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
