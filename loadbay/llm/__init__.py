"""Text corpus preprocessing for language model training.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator states otherwise:

- a null text is treated as empty, and a null `doc_id` is preserved and sorts last;
- every row is a separate document, so each duplicate row produces its own output;
- other columns are ignored regardless of name, or passed through unchanged by filters;
- texts are never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
