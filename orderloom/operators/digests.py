"""Content digests that identify an input regardless of file names and row order."""

from __future__ import annotations

from pyspark.sql import DataFrame


def row_hash(df: DataFrame) -> str:
    """Build a SQL row hash expression, with null flags because Spark's hash skips nulls."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in sorted(df.columns))})"


def digest(hash_expr: str) -> str:
    """Build a SQL aggregate of row hashes that detects modified, added or duplicated rows."""
    halves = (
        f"shiftright({hash_expr}, 32)",
        f"shiftright(shiftleft({hash_expr}, 32), 32)",
    )
    return f"concat_ws(':', count(*), {', '.join(f'sum({half})' for half in halves)})"


def compute_digest(df: DataFrame) -> str:
    return df.selectExpr(digest(row_hash(df))).first()[0]
