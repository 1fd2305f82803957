"""Operators that turn raw documents and chats into training data for language models.

The rest of packhouse doesn't depend on this subpackage. All operators follow the same rules:

- Null text is treated as an empty string, and invalid UTF-8 bytes are read as U+FFFD.
- Text is never truncated, regardless of length.
- Operators that add columns preserve all rows, including duplicates, and all other columns. An
  input column with the same name as an added column is overwritten.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
