"""Text corpus preprocessing for language model training.

``html_text`` and ``warc`` handle crawled pages. ``quality``, ``context_tree``, ``secrets`` and
``licenses`` evaluate documents. ``minhash``, ``repeats`` and ``decontamination`` detect duplicates
and data leakage, and ``bpe`` tokenizes the rest. ``queries`` runs them on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
