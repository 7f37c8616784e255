"""Row numbers, ranks and running aggregates over groups of any size.

A window function processes each group, or the whole table, in one task. These operators
range-partition the rows instead, so a large group spans many partitions. Windows run within a
partition, and each group's total from preceding partitions is added afterwards. Only one group can
cross each boundary, so the broadcast carry-over has at most one row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.sql import exprs, group_key
from orderloom.operators.reuse import checkpoint

# monotonically_increasing_id() stores the row offset in the low 33 bits and the partition ID above.
POSITION = "_position"
PARTITION_ID = f"int(shiftright({POSITION}, 33))"
_PARTITION_OFFSET = f"({POSITION} & {(1 << 33) - 1})"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

SortKeys = Sequence[Column | str]


def as_ordered(df: DataFrame) -> Ordered:
    """Add an increasing ``POSITION`` in the current row order and checkpoint the result."""
    checkpointed = checkpoint(
        df.selectExpr("*", f"monotonically_increasing_id() AS {POSITION}")
    )
    return Ordered(checkpointed, max(1, checkpointed.rdd.getNumPartitions()))


def sort_with_position(
    df: DataFrame, sort_keys: SortKeys, columns: Sequence[str] = ("*",)
) -> Ordered:
    """Sort and add ``POSITION``. Ties share a partition, so the last sort key should be unique."""
    return as_ordered(df.orderBy(*sort_keys).selectExpr(*columns))


@dataclass(frozen=True)
class Ordered:
    """Rows with a ``POSITION``. Grouped operations require sorting by the group keys first."""

    rows: DataFrame
    slices: int

    def reduced_to(self, subset: DataFrame) -> Ordered:
        """Wrap a subset of the rows, reusing their positions to avoid another sort."""
        return Ordered(subset, self.slices)

    def numbered(self, output_col: str) -> DataFrame:
        """Add 1-based row numbers without another shuffle. The rows must not have been filtered."""
        row_number = (
            f"coalesce(_carry_rows, 0) + {_PARTITION_OFFSET} + 1 AS {output_col}"
        )
        return self._with_carry(self.rows, [], {"rows": "1"}).selectExpr(
            *self.rows.columns, row_number
        )

    def with_earlier(
        self,
        by: Sequence[str] = (),
        sums: Mapping[str, str] | None = None,
        latest: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add running aggregates over the preceding rows of each group, excluding the current row.

        ``sums`` maps output columns to expressions to sum, defaulting to 0;
        ``latest`` maps output columns to expressions whose last non-null value is taken.
        """
        sums, latest = sums or {}, latest or {}
        window = f"(PARTITION BY {', '.join(['_slice', *by])} ORDER BY {POSITION} {_PRECEDING_ROWS_FRAME})"
        return self._with_carry(self._by_slice(), by, sums, latest).selectExpr(
            *self.rows.columns,
            *(
                f"coalesce(_carry_{name}, 0) + coalesce(sum({expr}) OVER {window}, 0) AS {name}"
                for name, expr in sums.items()
            ),
            *(
                f"coalesce(last({expr}, true) OVER {window}, _carry_{name}) AS {name}"
                for name, expr in latest.items()
            ),
        )

    def ranked(
        self, by: Sequence[str], sort_col: str, direction: str, output_col: str
    ) -> DataFrame:
        """Add each row's rank within its group by ``sort_col``; ties share a rank."""
        with_carry = self._with_carry(self._by_slice(), by, {"rows": "1"})
        with_carry = self._with_carry(with_carry, [*by, sort_col], {"ties": "1"})
        window = f"(PARTITION BY {', '.join(['_slice', *by])} ORDER BY {sort_col} {direction})"
        rank = f"rank() OVER {window} + coalesce(_carry_rows, 0) - coalesce(_carry_ties, 0)"
        return with_carry.selectExpr(
            *self.rows.columns, f"bigint({rank}) AS {output_col}"
        )

    def _by_slice(self) -> DataFrame:
        """Repartition by partition ID directly; hashing it would cause collisions and skew."""
        with_partition_id = self.rows.selectExpr("*", f"{PARTITION_ID} AS _slice")
        return with_partition_id.repartitionById(self.slices, "_slice")

    def _with_carry(
        self,
        df: DataFrame,
        by: Sequence[str],
        sums: Mapping[str, str],
        latest: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add ``_carry_`` columns with each group's aggregates over the preceding partitions."""
        latest = latest or {}
        if self.slices == 1:
            return df.selectExpr(
                "*", *(f"NULL AS _carry_{name}" for name in (*sums, *latest))
            )

        # Default to a single group. Unlike a literal, this expression remains a join key below.
        group_expr = group_key(by or [f"{POSITION} >= 0"])
        totals = self.rows.groupBy(
            *exprs(f"{PARTITION_ID} AS _of_slice", f"{group_expr} AS _of_group")
        ).agg(
            *exprs(
                *(f"sum({expr}) AS {name}" for name, expr in sums.items()),
                *(
                    f"max_by({expr}, if({expr} IS NULL, NULL, {POSITION})) AS {name}"
                    for name, expr in latest.items()
                ),
            )
        )
        window = "PARTITION BY _of_group ORDER BY _of_slice"
        carry = totals.selectExpr(
            "_of_slice",
            "_of_group",
            f"row_number() OVER ({window}) > 1 AS _continues",
            *(
                f"sum({name}) OVER ({window} {_PRECEDING_ROWS_FRAME}) AS _carry_{name}"
                for name in sums
            ),
            *(
                f"last({name}, true) OVER ({window} {_PRECEDING_ROWS_FRAME}) AS _carry_{name}"
                for name in latest
            ),
        ).filter("_continues")
        join_condition = F.expr(
            f"{PARTITION_ID} = _of_slice AND {group_expr} = _of_group"
        )
        joined = df.join(F.broadcast(carry), join_condition, "left")
        return joined.drop("_of_slice", "_of_group", "_continues")
