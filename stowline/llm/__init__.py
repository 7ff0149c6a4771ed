"""Operators that prepare a text corpus for training language models.

They take DataFrames with a ``text`` column (``url`` and ``html`` for pages) and share these conventions:

- Null text is treated as an empty string, and every text is processed in full.
- Duplicate rows each produce a result, and empty input produces empty output.
- Other columns may have any name and be null. Columns added by an operator overwrite
  input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
