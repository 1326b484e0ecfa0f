"""Operators that prepare a text corpus for training language models.

All operators ignore rows without an id, treat null text as empty and decode invalid UTF-8 as
U+FFFD. They inspect only the columns they reference; other columns have no effect, regardless of
their names. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this subpackage's code with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
