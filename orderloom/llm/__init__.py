"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` (pages and vectors have their own columns)
and read no other columns, so extra columns may have any name. Null text is treated as empty, and
an empty input produces an empty output. :mod:`orderloom.llm.queries` applies each operator to a
data directory. The rest of the library does not depend on this package.
"""
