"""Corpus preparation for language-model training: extract, filter, deduplicate, decontaminate, count and pack.

The operators take and return DataFrames; ``jobs`` applies each of them to a folder of tables. Unless documented
otherwise:

* each input row produces one output row, including duplicate rows and rows with a null id;
* null text is treated as an empty string, and long texts are never truncated;
* empty input produces an empty result with the usual schema;
* other columns pass through unchanged, except that an output column overwrites an input column of the same name.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
