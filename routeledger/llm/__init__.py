"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Unless documented otherwise, they follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, including duplicates and rows with null ids. Empty input gives empty output.
- Other columns pass through unchanged. An input column with the same name as an output column is overwritten.

Task code is pickled by value, so executors need its dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
