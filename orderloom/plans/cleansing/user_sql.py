"""Ad hoc SQL over the tables, with the same conversions that the load and the reports use."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.catalog import register_functions
from orderloom.model import EXTRACT, FILE_LINES, MODEL_TABLES
from orderloom.plans.loading.files import FILE_LINEAGE
from orderloom.plans.loading.load import DIAGNOSTICS, LINEAGE, QUARANTINE
from orderloom.sources.tables import Tables

SQL_TABLES = (
    EXTRACT,
    FILE_LINES,
    *MODEL_TABLES,
    *(
        table.with_columns(**LINEAGE, **FILE_LINEAGE)
        for table in (QUARANTINE, DIAGNOSTICS)
    ),
)

ORDERS_AS_REPORTED = """
    SELECT to_order_number(order_ref) AS order_number,
           convert_date(order_date, 'DD-MON-YYYY') AS order_day,
           convert_date(order_date, 'YYYY-MM') AS order_period,
           format_amount(order_total_amount) AS order_total,
           count(*) AS extract_rows
    FROM po_extract
    GROUP BY ALL
"""


def run_sql(
    spark: SparkSession, views: Mapping[str, DataFrame], statement: str
) -> DataFrame:
    """Register the conversion functions and temporary views, then run the SQL statement."""
    register_functions(spark)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def sql_cleansing(
    spark: SparkSession, data_dir: str, statement: str = ORDERS_AS_REPORTED
) -> DataFrame:
    """Run custom SQL over the tables, with the conversions available as functions.

    A store also exposes ``quarantine`` and ``diagnostics``. The default statement counts the
    extract's rows by order number, day and total, formatted as in the reports.
    """
    tables = Tables(spark, data_dir)
    referenced_tables = (
        table for table in SQL_TABLES if table.name in statement.lower()
    )
    views = {
        table.name: tables.read(table)
        for table in referenced_tables
        if tables.has(table)
    }
    return run_sql(spark, views, statement)
