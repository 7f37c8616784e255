"""Data quality checks for the extract before a load and for the stored tables after it."""
