"""Text corpus preprocessing for language model training.

Document operators read the `doc_id` and `text` columns and ignore all others, regardless of name. Null text
is treated as an empty string. Each row is one document: duplicate rows produce one result per occurrence, and
null ids are passed through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
