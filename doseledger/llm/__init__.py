"""Text corpus preprocessing for training: filtering, deduplication, search, mixing, sharding and tokenisation.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and follow these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of its length.
- Empty input produces an empty result with the usual schema.
- Other columns may have any name. When an operator passes its input columns through, a result column replaces any
  input column of the same name.
- Ids are expected to be unique and non-null. Each operator documents how it handles null and duplicate ids.
- Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor only reruns its own tasks.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
