"""Skew-tolerant many-to-one joins.

Adaptive query execution splits a skewed join partition only if both sides come directly from a
shuffle, and never on the nullable side of an outer join. That excludes joins to an aggregate and
joins from orders to their invoices, so hot keys are salted here.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.sizes import (
    is_broadcastable,
    get_shuffle_partitions,
    estimate_size_bytes,
)

# A key is hot if it would fill half a shuffle partition on its own and has at least this many rows.
HOT_KEY_ROWS = 500
MAX_HOT_KEYS = 2_000
SALTS_PER_PARTITION = 4

SAMPLE_BYTES_PER_PARTITION = 16 << 10
MIN_SAMPLE_FRACTION = 0.001

# Cache recent samples by query plan hash, so that several joins on the same key sample only once.
MAX_CACHED_SAMPLES = 64
_SAMPLE_CACHE: dict[int, list] = {}


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    row_id: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``rows.join(lookup, on, how)`` with skew handling; ``lookup`` has few rows per key.

    The lookup table is broadcast if it is within the session's broadcast threshold. Otherwise both
    sides are shuffled: rows with hot keys are salted by ``row_id``, an expression that varies
    within a key, and only the lookup rows for those keys are replicated. Detecting hot keys scans
    the key columns of ``rows``, or of ``like``, an optional DataFrame with the same keys that is
    cheaper to read.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    preserves_lookup = how in ("right", "full")
    if not preserves_lookup and is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), join_keys, how)

    key_hash = f"xxhash64({', '.join(join_keys)})"
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hot_keys = _estimate_hot_keys(
        rows if like is None else like, key_hash, num_partitions
    )
    if not hot_keys:
        return rows.join(lookup, join_keys, how)

    num_salts = SALTS_PER_PARTITION * min(
        num_partitions, math.ceil(max(hot_keys.values()) / HOT_KEY_ROWS)
    )
    is_hot = f"{key_hash} IN ({', '.join(map(str, hot_keys))})"
    salted_rows = rows.selectExpr(
        "*",
        f"if({is_hot}, int(pmod(xxhash64({row_id}), {num_salts})), 0) AS _salt",
        "true AS _found",
    )
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
    replicated_lookup = lookup.selectExpr(
        "*", f"{is_hot} AND {keys_not_null} AS _copy"
    ).selectExpr("*", f"explode(sequence(0, if(_copy, {num_salts - 1}, 0))) AS _salt")
    joined = salted_rows.join(replicated_lookup, [*join_keys, "_salt"], how)
    if preserves_lookup:
        # Drop unmatched replicas: a hot key has matches, but not necessarily for every salt.
        joined = joined.filter("_found OR NOT _copy")
    return joined.drop("_salt", "_found", "_copy")


def _estimate_hot_keys(
    rows: DataFrame, key_hash: str, num_partitions: int
) -> dict[int, float]:
    """Map the hashes of the hottest keys to row counts estimated from a sample.

    The result only affects performance: an undetected hot key is joined without salting.
    """
    if is_broadcastable(rows):
        return {}
    target_fraction = (
        SAMPLE_BYTES_PER_PARTITION * num_partitions / max(1, estimate_size_bytes(rows))
    )
    fraction = min(1.0, max(MIN_SAMPLE_FRACTION, target_fraction))
    counts = (
        rows.selectExpr(f"{key_hash} AS key")
        .sample(fraction, seed=1)
        .rollup("key")
        .count()
    )
    top_counts = _SAMPLE_CACHE.get(plan_hash := counts.semanticHash())
    if top_counts is None:
        if len(_SAMPLE_CACHE) >= MAX_CACHED_SAMPLES:
            _SAMPLE_CACHE.clear()
        top_counts = _SAMPLE_CACHE[plan_hash] = counts.orderBy(F.desc("count")).take(
            MAX_HOT_KEYS + 1
        )
    estimates = {key: count / fraction for key, count in top_counts}
    threshold = max(HOT_KEY_ROWS, estimates.pop(None, 0) / (2 * num_partitions))
    return {
        key: estimate for key, estimate in estimates.items() if estimate >= threshold
    }
