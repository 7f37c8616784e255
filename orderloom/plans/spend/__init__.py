"""Spend analysis by location, supplier and month."""
