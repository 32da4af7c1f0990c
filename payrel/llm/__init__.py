"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Code that runs inside tasks is pickled by value
and shipped with the job, so it does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
