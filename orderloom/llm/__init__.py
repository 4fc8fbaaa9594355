"""Text preprocessing for LLM training: filtering, deduplication, data mixing and tokenisation.

The operators require ``doc_id`` and ``text`` columns, and some also use ``lang`` and ``source``.
They read no other columns, so extra columns can have any name. The rest of the library does not
depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
