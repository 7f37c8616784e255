"""Supplier rankings by spend.

Spend is the sum of positive item amounts, because an order's total repeats on each of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.sql import exprs, group_key
from orderloom.model import MONEY_SUM
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordering import sort_with_position
from orderloom.operators.reuse import share
from orderloom.plans.relations import REGION
from orderloom.sources.tables import Tables

TOP_N = 5

# ABC thresholds: a supplier gets the first class whose threshold exceeds the cumulative spend
# share of all higher-ranked suppliers.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def compute_supplier_spend(orders: DataFrame, items: DataFrame, *by: str) -> DataFrame:
    """Aggregate ``spend`` by supplier id and any additional order expressions in ``by``."""
    order_keys = orders.selectExpr("order_id", "supplier_id", *by)
    order_items = lookup_join(
        items.filter("item_amount > 0"), order_keys, "order_id", "item_id"
    )
    return order_items.groupBy(*order_keys.columns[1:]).agg(
        F.expr("sum(item_amount) AS spend")
    )


def rank_top_suppliers(
    suppliers: DataFrame, orders: DataFrame, items: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return the ``top_n`` suppliers by spend for each region and year.

    Spark keeps only each task's top rows before the shuffle, so large regions need no skew
    handling.
    """
    spend = share(
        compute_supplier_spend(orders, items, "year(order_date) AS order_year")
        .join(
            suppliers.selectExpr("supplier_id", "supplier_name", REGION), "supplier_id"
        )
        .selectExpr(
            f"{group_key(['region', 'order_year'])} AS market",
            "* EXCEPT (region, order_year)",
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY market ORDER BY spend DESC, supplier_id) AS place"
    top_suppliers = spend.selectExpr("*", rank_expr).filter(f"place <= {top_n}")
    market_totals = spend.groupBy("market").agg(F.expr("sum(spend) AS all_spend"))
    return top_suppliers.join(market_totals, "market").selectExpr(
        "market.*",
        "place",
        "supplier_id",
        "supplier_name",
        "spend",
        "double(spend) / double(all_spend) AS share",
    )


def compute_spend_concentration(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rank suppliers by descending spend, with cumulative spend, cumulative share and ABC class."""
    ordered = sort_with_position(
        compute_supplier_spend(orders, items), [F.desc("spend"), "supplier_id"]
    )
    total_spend = ordered.rows.agg(*exprs(f"CAST(sum(spend) AS {MONEY_SUM})")).scalar()
    ranked = ordered.with_earlier(sums={"larger": "1", "larger_spend": "spend"})
    return ranked.withColumn("all_spend", total_spend).selectExpr(
        "supplier_id",
        "spend",
        "larger + 1 AS place",
        f"CAST(larger_spend + spend AS {MONEY_SUM}) AS cumulative_spend",
        "double(cumulative_spend) / double(all_spend) AS cumulative_share",
        f"""CASE WHEN 100 * larger_spend < {CLASS_A_PERCENT} * all_spend THEN 'A'
                 WHEN 100 * larger_spend < {CLASS_B_PERCENT} * all_spend THEN 'B'
                 ELSE 'C'
            END AS spend_class""",
    )


def top_suppliers_by_region(
    spark: SparkSession, data_dir: str, top_n: int = TOP_N
) -> DataFrame:
    """List the top suppliers for each region and year, with their share of its spend."""
    tables = Tables(spark, data_dir)
    return rank_top_suppliers(tables.suppliers, tables.orders, tables.items, top_n)


def supplier_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all suppliers by spend and assign each an ABC class."""
    tables = Tables(spark, data_dir)
    return compute_spend_concentration(tables.orders, tables.items)
