"""Standard audit tests: invoice sampling, split order detection and Benford's law analysis."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import exprs
from orderloom.model import MONEY_SUM
from orderloom.operators.ordering import sort_with_position
from orderloom.plans.relations import PURCHASE_ORDER_COLUMNS, with_order
from orderloom.sources.tables import Tables

SAMPLING_START = 50_000
SAMPLING_INTERVAL = 100_000

APPROVAL_LIMIT = 10_000
SPLIT_WINDOW_DAYS = 3

# Expected probability of each leading digit under Benford's law.
BENFORD_PROBABILITIES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}
# Chi-square critical value at p = 0.001. Requires an expected count of at least five per digit.
CHI_SQUARE_THRESHOLD = 26.12
MIN_INVOICES_FOR_TEST = 110


def monetary_unit_sample(
    invoices: DataFrame,
    first_point: int = SAMPLING_START,
    interval: int = SAMPLING_INTERVAL,
) -> DataFrame:
    """Select invoices where the running total, ordered by invoice id, crosses a sampling point.

    Every monetary unit has the same selection probability, and the sample is deterministic.
    """
    if not 0 < first_point <= interval:
        raise ValueError("The first sampling point must lie within the first interval")

    interval_offset = f"(earlier_total + {interval - first_point}) % {interval}"
    output_columns = ["invoice_id", "invoice_reference", "invoice_amount"]
    sorted_invoices = sort_with_position(
        invoices.filter("invoice_amount > 0"), ["invoice_id"], output_columns
    )
    return (
        sorted_invoices.with_earlier(sums={"earlier_total": "invoice_amount"})
        .selectExpr(
            *output_columns,
            f"CAST(earlier_total + invoice_amount AS {MONEY_SUM}) AS running_total",
            f"({interval_offset} + invoice_amount) DIV {interval} AS hits",
        )
        .filter("hits > 0")
    )


def find_suspected_splits(
    orders: DataFrame, limit: int = APPROVAL_LIMIT, days: int = SPLIT_WINDOW_DAYS
) -> DataFrame:
    """Find date windows in which a supplier has multiple orders with totals in [limit / 2, limit).

    Returns one row per supplier and window end date. Orders are pre-aggregated by day, so even
    the largest supplier's window partition has at most one row per date.
    """
    daily_totals = (
        orders.groupBy(*PURCHASE_ORDER_COLUMNS)
        .agg(*exprs("min(order_date) AS day", "max(order_total_amount) AS total"))
        .filter(f"2 * total >= {limit} AND total < {limit}")
        .groupBy("supplier_id", "day")
        .agg(*exprs("count(*) AS n", "sum(total) AS total"))
    )
    window = f"OVER (PARTITION BY supplier_id ORDER BY day RANGE {days} PRECEDING)"
    return daily_totals.selectExpr(
        "supplier_id",
        f"min(day) {window} AS first_date",
        "day AS last_date",
        f"sum(n) {window} AS purchase_orders",
        f"CAST(sum(total) {window} AS {MONEY_SUM}) AS combined_total",
    ).filter("purchase_orders > 1")


def first_digit_test(invoices: DataFrame, orders: DataFrame) -> DataFrame:
    """Run a chi-square test of each supplier's leading digits against ``BENFORD_PROBABILITIES``.

    Only amounts of 10 or more are tested. Fixed prices also fail this test, so ``is_unusual``
    flags a supplier for review and is not an audit finding.
    """
    first_digits = with_order(
        invoices.filter("invoice_amount >= 10"), orders, "supplier_id"
    ).selectExpr(
        "supplier_id", "int(left(string(bigint(invoice_amount)), 1)) AS first_digit"
    )
    residual_exprs = (
        f"count_if(first_digit = {digit}) - {probability}d * count(*)"
        for digit, probability in BENFORD_PROBABILITIES.items()
    )
    residuals = first_digits.groupBy("supplier_id").agg(
        *exprs(
            "count(*) AS invoice_rows", f"array({', '.join(residual_exprs)}) AS excess"
        )
    )
    terms = (
        f"pow(excess[{digit - 1}], 2) / {probability}d"
        for digit, probability in BENFORD_PROBABILITIES.items()
    )
    return residuals.selectExpr(
        "supplier_id",
        "invoice_rows",
        f"round(({' + '.join(terms)}) / invoice_rows, 3) AS chi_square",
        "int(array_position(excess, array_max(excess))) AS favoured_digit",
        f"invoice_rows >= {MIN_INVOICES_FOR_TEST} AND chi_square > {CHI_SQUARE_THRESHOLD} AS is_unusual",
    )


def split_purchase_orders(
    spark: SparkSession,
    data_dir: str,
    limit: int = APPROVAL_LIMIT,
    days: int = SPLIT_WINDOW_DAYS,
) -> DataFrame:
    """Find purchases that may have been split into several orders to avoid an approval limit."""
    return find_suspected_splits(Tables(spark, data_dir).orders, limit, days)


def invoice_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each supplier's invoice amounts against Benford's law to flag possible fabrication."""
    tables = Tables(spark, data_dir)
    return first_digit_test(tables.invoices, tables.orders)


def sample_invoices_for_audit(
    spark: SparkSession,
    data_dir: str,
    first_point: int = SAMPLING_START,
    interval: int = SAMPLING_INTERVAL,
) -> DataFrame:
    """Sample invoices for audit at fixed monetary intervals, so large ones are always selected."""
    return monetary_unit_sample(Tables(spark, data_dir).invoices, first_point, interval)
