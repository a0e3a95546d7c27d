"""Training-data operators: search, tokenising, mixing, filtering, archiving and formatting of text corpora.

Functions of this subpackage that run inside tasks travel with the task by
value, so executors need only Python and the listed packages.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
