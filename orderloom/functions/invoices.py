"""Map invoice statuses to follow-up actions and format invoice lists."""

from __future__ import annotations

PENDING = "Pending"
IS_PENDING = f"invoice_status = '{PENDING}'"
IS_PAID = "invoice_status = 'Paid'"
IS_UNVERIFIED = "invoice_status IS NULL"

# Follow-up action labels used in reports.
FOLLOW_UP = "To follow up"
VERIFY = "To verify"
NO_ACTION = "No Action"

# Placeholder for an empty invoice list, and the delimiter for a non-empty one.
NO_INVOICES = "No Invoices"
LIST_SEPARATOR = "|"


def action_status(any_pending: str, any_unverified: str) -> str:
    """Derive the action for a set of invoices; pending takes precedence over unverified."""
    return f"""
        CASE WHEN {any_pending} THEN '{FOLLOW_UP}'
             WHEN {any_unverified} THEN '{VERIFY}'
             ELSE '{NO_ACTION}'
        END"""


def format_invoice_list(references: str) -> str:
    """Sort and join an array of invoice references; ``NO_INVOICES`` if it is empty."""
    joined = f"array_join(sort_array({references}), '{LIST_SEPARATOR}')"
    return f"coalesce(nullif({joined}, ''), '{NO_INVOICES}')"
