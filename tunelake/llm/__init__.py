"""Text preprocessing for LLM training: deduplication, filtering, data mixing and formatting.

Operators take DataFrames and input column names. Unless documented otherwise:

- Null text is treated as an empty string, and input text is never truncated.
- IDs may be null or duplicated. Each row is a separate document with its own result.
- Other columns pass through, but are overwritten by output columns of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
