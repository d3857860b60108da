"""Text corpus preparation for language model training: filtering, deduplication and mixing.

Operators take document DataFrames with at least `doc_id` and `text`. Reporting operators return
only their own columns and cleaning operators return exactly the input columns, so input columns
cannot collide with intermediate ones. The rest of `holdfast` does not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
