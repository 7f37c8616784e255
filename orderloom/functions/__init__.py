"""Row-level conversions that use only built-in Spark functions.

Each takes a SQL expression string, usually a column name, and returns another. The same definition
therefore works in ``selectExpr``, ``F.expr`` and the SQL functions registered by
:mod:`orderloom.functions.catalog`, and no rows are serialised to Python.
"""
