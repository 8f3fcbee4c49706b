"""LLM training data preparation: language ID, deduplication, filtering, mixing and formatting.

Nothing else in the library imports this package. Operators expect the columns ``doc_id``
(an integer) and ``text`` unless documented otherwise. Operators that add columns overwrite input
columns of the same name and pass all other columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
