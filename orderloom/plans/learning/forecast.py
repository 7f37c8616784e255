"""Forecast monthly order counts by region.

Most regions are too small to show seasonality, so the forecast is top-down. The overall total is
a seasonal naive forecast: the same month of the previous year, scaled by median year-over-year
growth. Each region is allocated its average monthly share of that total. Both growth and shares
use the full history, weighted towards recent months, and are robust to a single outlier month.

Months are offsets from the first forecast month, so historical months are -1, -2 and so on.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import months_since
from orderloom.functions.sql import exprs, inline_structs, struct
from orderloom.operators.reuse import materialize
from orderloom.plans.relations import REGION
from orderloom.plans.reports.supplier_summary import compute_monthly_totals
from orderloom.sources.tables import Tables

FIRST_MONTH = date(2024, 10, 1)
HORIZON_MONTHS = 3
MONTHLY_DECAY = 0.95


def forecast_total_orders(totals: Mapping[int, int], month: int) -> float:
    """Forecast a month's order count across all regions from historical monthly totals.

    If growth is undefined or zero, fall back to the weighted average since the first order.
    """
    active_months = [offset for offset in totals if totals[offset]]
    if not active_months:
        return 0.0
    history = range(min(active_months), 0)
    if comparable_months := [offset for offset in history if totals.get(offset - 12)]:
        yoy_ratios = [
            totals.get(offset, 0) / totals[offset - 12] for offset in comparable_months
        ]
        growth = np.quantile(
            yoy_ratios,
            0.5,
            weights=_compute_decay_weights(comparable_months),
            method="inverted_cdf",
        )
        if growth:
            return float(totals.get(month % 12 - 12, 0) * growth ** (month // 12 + 1))
    return float(
        _compute_decay_weights(history) @ [totals.get(offset, 0) for offset in history]
    )


def _compute_decay_weights(months: Sequence[int]) -> np.ndarray:
    """Return exponential decay weights for past months, normalized to sum to 1."""
    weights = MONTHLY_DECAY ** (max(months, default=0) - np.array(months, float))
    return weights / weights.sum()


def forecast_by_region(
    orders: DataFrame,
    suppliers: DataFrame,
    first_month: date = FIRST_MONTH,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Forecast each month for regions with history, using only orders before ``first_month``."""
    origin = f"DATE '{first_month.replace(day=1)}'"
    monthly_counts = materialize(
        compute_monthly_totals(orders)
        .join(suppliers, "supplier_id")
        .groupBy(*exprs(REGION, f"{months_since('order_month', origin)} AS month"))
        .agg(*exprs("sum(total_orders) AS orders"))
    )
    # There is only one row per month, so this is safe to collect and broadcast.
    totals = dict(
        sorted(
            monthly_counts.filter("month < 0").groupBy("month").sum("orders").collect()
        )
    )
    per_order_weights = _compute_decay_weights(list(totals)) / list(totals.values())
    weights = pa.table(
        {"month": pa.array(list(totals), pa.int32()), "weight": per_order_weights}
    )
    weighted_counts = monthly_counts.join(
        F.broadcast(orders.sparkSession.createDataFrame(weights)), "month", "left"
    )

    # Sum as decimals so the result is exact regardless of row order.
    region_share = "double(sum(CAST(weight * orders AS decimal(28,27))))"
    month_structs = (
        struct(
            order_month=f"add_months({origin}, {month})",
            forecast_orders=f"{region_share} * {forecast_total_orders(totals, month)}d",
            actual_orders=f"sum(if(month = {month}, orders, 0))",
        )
        for month in range(horizon)
    )
    forecast = weighted_counts.groupBy("region").agg(
        *exprs("min(month) AS since", inline_structs(month_structs))
    )
    return forecast.filter("since < 0").drop("since")


def forecast_region_orders(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Forecast each region's monthly order count from ``first_month`` on, alongside actuals."""
    tables = Tables(spark, data_dir)
    return forecast_by_region(tables.orders, tables.suppliers, first_month, horizon)
