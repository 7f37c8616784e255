"""Supplier master data: change history and deduplication."""
