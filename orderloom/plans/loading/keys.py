"""Surrogate keys for new rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numbers import clean_amount
from orderloom.model import MODEL_TABLES, SUPPLIERS, Table
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordering import POSITION, sort_with_position
from orderloom.operators.reuse import run_concurrently, materialize, union_by_name
from orderloom.plans.loading.normalize import filter_unknown_suppliers
from orderloom.plans.quality.validation import HAS_INVOICE, filter_valid_rows
from orderloom.sources.store import Change, Store
from orderloom.sources.tables import Tables

ALL_KEYS = range(-(2**63), 2**63)
_BLOCK_BITS = 52

# Keys preserve the gaps in ``src_seq``, unless that would consume more than this many keys per row.
MAX_KEYS_PER_ROW = 1_000


class FreeKeyRanges:
    """Unused keys, as ``[start, stop]`` ranges in allocation order; ``stop`` is exclusive."""

    def __init__(self, ranges: Iterable[Sequence[int]]):
        self._ranges = [list(key_range) for key_range in ranges]

    @classmethod
    def of_tables(cls, tables: Mapping[Table, DataFrame]) -> FreeKeyRanges:
        """Find the free range above the highest used key, plus a large gap as a fallback.

        Orphaned foreign keys count as used, or an orphaned invoice could join to a new order.
        Used keys are aggregated into at most 4,096 blocks; the fallback is the widest gap between them.
        """
        used_keys = union_by_name(
            df.selectExpr(f"explode(array({', '.join(table.id_columns)})) AS id")
            for table, df in tables.items()
        )
        blocks = used_keys.groupBy(F.shiftright("id", _BLOCK_BITS)).agg(
            F.min("id"), F.max("id")
        )
        used_ranges = sorted(
            (low, high) for block, low, high in blocks.collect() if block is not None
        )
        lows, highs = zip(*used_ranges or [(0, 0)])
        *gaps, top_range = zip(
            [ALL_KEYS.start, *(high + 1 for high in highs)], [*lows, ALL_KEYS.stop]
        )
        return cls([top_range, max(gaps, key=lambda gap: gap[1] - gap[0])])

    @classmethod
    def of_store(cls, store: Store) -> FreeKeyRanges:
        """Read the ranges saved by earlier loads; only the first load scans the stored keys."""
        if "free_keys" in store.properties:
            return cls(store.properties["free_keys"])
        return cls.of_tables({table: store.read(table) for table in MODEL_TABLES})

    def save(self, change: Change) -> None:
        change.properties["free_keys"] = self._ranges

    def take(self, count: int) -> int:
        """Allocate ``count`` consecutive keys and return the first."""
        for key_range in self._ranges:
            start, stop = key_range
            if stop - start >= count:
                key_range[0] += count
                return start
        raise OverflowError(f"No range of {count} unused keys is left")

    def assign(
        self, df: DataFrame, count: int, first_seq: int, last_seq: int
    ) -> DataFrame:
        """Add ``row_key`` to at most ``count`` rows by offsetting ``src_seq``, avoiding a shuffle.

        Falls back to consecutive numbering if the ``src_seq`` range is too wide.
        """
        span, (start, stop) = last_seq - first_seq + 1, self._ranges[0]
        if span > min(MAX_KEYS_PER_ROW * count, stop - start):
            return self.number(df, count)
        return df.selectExpr(
            "*", f"bigint(src_seq - {first_seq}L + {self.take(span)}) AS row_key"
        )

    def number(self, df: DataFrame, count: int) -> DataFrame:
        """Add a consecutive ``row_key`` to at most ``count`` rows; ``src_seq`` may repeat."""
        numbered = sort_with_position(df, ["src_seq"]).numbered("place")
        return numbered.selectExpr(
            "*", f"bigint(place - 1 + {self.take(count)}) AS row_key"
        )


def assign_surrogate_keys(
    extract: DataFrame, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Assign sequential keys per table to the valid rows, in extract order.

    The keys are running sums over range partitions, so each task processes only its own partition.
    """
    max_keys_df = union_by_name(
        df.select(table.key) for table, df in tables.items()
    ).selectExpr(*(f"coalesce(max({table.key}), 0) AS {table.key}" for table in tables))
    valid_rows = filter_valid_rows(extract, tables[SUPPLIERS]).selectExpr(
        "src_seq",
        "supplier_name",
        f"{clean_amount('order_line_amount')} IS NOT NULL AS has_item",
        f"{HAS_INVOICE} AS has_invoice",
    )
    max_keys, valid_rows = run_concurrently(
        extract.sparkSession, max_keys_df.first, partial(materialize, valid_rows)
    )
    offsets = {key: f"{value}L" for key, value in max_keys.asDict().items()}
    ordered = sort_with_position(valid_rows, ["src_seq"])

    first_positions = ordered.rows.groupBy("supplier_name").agg(
        F.expr(f"min({POSITION}) AS {POSITION}")
    )
    new_suppliers = (
        ordered.reduced_to(filter_unknown_suppliers(first_positions, tables[SUPPLIERS]))
        .with_earlier(sums={"suppliers": "1"})
        .selectExpr(
            "supplier_name", f"suppliers + 1 + {offsets['supplier_id']} AS supplier_id"
        )
    )
    supplier_keys = new_suppliers.union(
        tables[SUPPLIERS].select(*new_suppliers.columns)
    )

    increments = {
        "orders": "1",
        "items": "int(has_item)",
        "invoices": "int(has_invoice)",
    }
    running_counts = ordered.with_earlier(sums=increments)
    return lookup_join(
        running_counts, supplier_keys, "supplier_name", "src_seq", like=valid_rows
    ).selectExpr(
        "src_seq",
        "supplier_id",
        f"orders + 1 + {offsets['order_id']} AS order_id",
        f"if(has_item, items + 1 + {offsets['item_id']}, NULL) AS item_id",
        f"if(has_invoice, invoices + 1 + {offsets['invoice_id']}, NULL) AS invoice_id",
    )


def assign_identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless keys to new suppliers, orders, items and invoices, after the stored keys.

    Use it where another system expects identity columns; loads do not need gapless keys.
    """
    tables = Tables(spark, data_dir)
    return assign_surrogate_keys(tables.extract, tables.model)
