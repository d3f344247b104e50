"""Text corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

Documents are rows with a bigint `doc_id` and a string `text`. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, even if its id is null or duplicated. Empty input produces empty output.
- Other columns pass through, but a column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
