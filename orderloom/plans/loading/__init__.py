"""Load the flat extract into the supplier, order, item and invoice tables."""
