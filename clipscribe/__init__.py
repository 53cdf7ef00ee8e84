"""Audio transcription workflows as PySpark jobs."""

import sys

from pyspark import cloudpickle

# Pickle the small amount of task-side Python code by value, so this package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
