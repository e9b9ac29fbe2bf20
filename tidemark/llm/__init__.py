"""Preparation of training corpora: cleaning, deduplication, screening and tokenising at scale.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a folder. Functions that run on executors travel with the job, so the
package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
