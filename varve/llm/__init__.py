"""Text preprocessing operators for language model training.

Document operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of their
names. Unless a function documents otherwise:

- it returns one row per input row, so duplicate rows produce duplicate results and an empty input
  produces an empty result;
- ids are passed through unchanged, and may be null or duplicated;
- null text is treated as empty, and text is never truncated;
- offsets are zero-based code point positions, and span ends are exclusive.

Functions named ``drop_*`` are filters: they return input rows unchanged, with all their columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
