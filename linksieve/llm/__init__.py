"""Transform a document corpus into training data for language models.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``; some also read ``lang`` and
``source``. Unless an operator documents otherwise, edge cases are handled as follows:

- Null text is treated as an empty string. A null language or source forms its own group.
- Texts are processed in full, regardless of length.
- Every row is a document, even if its id is null or duplicated, and joins never fan out rows.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored regardless of name. Functions that return documents preserve them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
