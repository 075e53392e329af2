"""Operators that prepare a text corpus for training language models.

Operators that annotate documents preserve every input row and column. As with `withColumn`, an
output column replaces an input column of the same name. Each operator documents how it handles
nulls, empty texts and duplicate rows. Texts are never truncated, and an empty input produces an
empty result.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
