"""Group purchase orders that share invoices and must therefore be reconciled together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import exprs
from orderloom.model import MONEY_SUM
from orderloom.operators.components import connected_components, build_edges_by_key
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import materialize, share, union_by_name
from orderloom.plans.relations import PURCHASE_ORDER_KEY, with_order
from orderloom.sources.tables import Tables


def group_by_shared_invoices(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Assign each purchase order to a connected component. Its lowest order id is its node id."""
    order_rows = orders.selectExpr("order_id", PURCHASE_ORDER_KEY, "order_total_amount")
    purchase_orders = share(
        order_rows.groupBy("purchase_order").agg(
            *exprs("min(order_id) AS node", "max(order_total_amount) AS ordered")
        )
    )
    orders_with_node = lookup_join(
        order_rows, purchase_orders, "purchase_order", "order_id"
    )
    invoice_totals = materialize(
        with_order(invoices, orders_with_node, "purchase_order.supplier_id", "node")
        .groupBy("node", "supplier_id", "invoice_reference")
        .agg(*exprs("sum(invoice_amount) AS invoiced"))
    )
    totals_with_reference = invoice_totals.filter("invoice_reference IS NOT NULL")
    edges = build_edges_by_key(
        totals_with_reference, "node", ["supplier_id", "invoice_reference"]
    )

    nodes = materialize(
        union_by_name(
            [
                purchase_orders.selectExpr("node", "purchase_order.*", "ordered"),
                invoice_totals.select("node", "invoiced"),
                connected_components(edges),
            ]
        )
        .groupBy("node")
        .agg(
            *exprs(
                "max(supplier_id) AS supplier_id",
                "max(order_ref) AS order_ref",
                "max(component) AS component",
                "max(ordered) AS ordered",
                "sum(invoiced) AS invoiced",
            )
        )
    )
    # Most purchase orders are isolated nodes, which skip this aggregation and use their own totals.
    component_totals = share(
        nodes.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            *exprs(
                "count(*) AS n",
                "sum(ordered) AS all_ordered",
                "sum(invoiced) AS all_invoiced",
            )
        )
    )
    return lookup_join(nodes, component_totals, "component", "node", "left").selectExpr(
        "supplier_id",
        "order_ref",
        "coalesce(component, node) AS group_id",
        "coalesce(n, 1) AS group_size",
        "coalesce(all_ordered, ordered) AS group_order_total",
        f"CAST(coalesce(all_invoiced, invoiced) AS {MONEY_SUM}) AS group_invoice_total",
    )


def settlement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each supplier's purchase orders by shared invoices and compute the group totals."""
    tables = Tables(spark, data_dir)
    return group_by_shared_invoices(tables.orders, tables.invoices)
