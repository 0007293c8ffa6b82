"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and archiving.

Nothing else in the library depends on this package. Its executor-side code is pickled by value with each job, so
executors need only its third-party dependencies.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
