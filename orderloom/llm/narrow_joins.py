"""Join narrow tables onto text or token data, broadcasting when safe to avoid a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import materialize_with_metrics

BROADCAST_ROWS = 2_000_000


def join_narrow(
    rows: DataFrame, narrow: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow table: one with no text or array columns, so row count bounds its size.

    ``narrow`` is materialized and counted first, then broadcast if it has at most
    ``BROADCAST_ROWS`` rows. Otherwise both sides are shuffled, and hot keys in ``rows`` are salted
    by ``doc_id``.
    """
    narrow, metrics = materialize_with_metrics(narrow, rows="count(*)")
    if metrics["rows"] <= BROADCAST_ROWS:
        return rows.join(F.broadcast(narrow), on, how)
    return lookup_join(rows, narrow, on, "doc_id", how)
