"""Prepare text for training language models: extract, filter, deduplicate, redact, mix, tokenize and shard it.

Nothing else in the library imports this package. Its Python functions are pickled by value with each job, so
executors need numpy, pandas, pyarrow, regex, xxhash and pyahocorasick installed, but not the library itself.

Operators that add columns preserve all input rows and columns, but overwrite any column with the same name as an
output column. Operators that return a new table read only the specified columns.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
