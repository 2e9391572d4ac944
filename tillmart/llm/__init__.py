"""Text preprocessing for LLMs: extraction, archiving, filtering, deduplication, formatting and tokenisation.

Documents have the columns ``doc_id`` and ``text``. Pages have the columns ``page_id``, ``url`` and ``html``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party packages installed but not tillmart.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
