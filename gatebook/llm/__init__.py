"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. Its operators follow these conventions:

- Document operators return every input row with the result columns added. An input column with the same name as a
  result column is overwritten; all other columns pass through unchanged.
- Null text is treated as an empty string, and empty input produces an empty result with the usual schema.
- Ids may be null or duplicated. Null ids sort last. Rows with the same id but different text are separate documents.
  Rows with the same id and text are treated as one document and all receive the same result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
