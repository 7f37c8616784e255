"""The order summary, median order and supplier reports, as tables and as text."""
