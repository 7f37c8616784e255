"""Accounts payable: ordered amounts, invoiced amounts and outstanding items."""
