"""Upsert the latest supplier contacts and invoice statuses, which the insert-only load ignores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql import exprs, struct
from orderloom.model import Table
from orderloom.operators.joins import lookup_join
from orderloom.plans.relations import with_order, with_supplier
from orderloom.sources.folders import new_folder_path
from orderloom.sources.store import INITIAL_CHANGE_ID, Store
from orderloom.sources.tables import Tables

# Sort key for extract rows, oldest to newest; a null timestamp sorts first.
RECENCY = "struct(recorded_at, src_seq)"
# Each value is stored with its recency, so late-arriving data cannot overwrite a newer value.
# Recency is null for values seeded from the model tables, so any extract row replaces them.
_AS_OF_TYPE = "struct<recorded_at:timestamp,src_seq:bigint>"

CONTACT_FIELDS = ("contact_name", "contact_number", "email")
CONTACTS = Table("supplier_contacts").with_columns(
    supplier_name="string",
    stored_id="bigint",
    action="string",
    **dict.fromkeys(CONTACT_FIELDS, "string"),
    **{f"{field}_as_of": _AS_OF_TYPE for field in CONTACT_FIELDS},
)

INVOICE_KEY = ["supplier_name", "invoice_reference"]
HAS_INVOICE_KEY = "supplier_name IS NOT NULL AND invoice_reference IS NOT NULL"
_STATUS_STRUCT = "struct(invoice_status, invoice_hold_reason)"
INVOICE_REGISTER = Table("invoice_register").with_columns(
    supplier_name="string",
    invoice_reference="string",
    invoice_status="string",
    invoice_hold_reason="string",
    previous_status="string",
    action="string",
    status_as_of=_AS_OF_TYPE,
)


def _merge_action_expr(is_changed: str) -> str:
    """Return SQL for a row's merge action. Existing rows always have a non-null ``action``."""
    return f"""
        CASE WHEN action IS NULL THEN 'inserted' WHEN {is_changed} THEN 'updated' ELSE 'unchanged' END
        AS action"""


def _latest_value_expr(
    current: str, current_as_of: str, incoming: str, incoming_as_of: str
) -> str:
    """Return SQL that picks the incoming value, if any, unless the current one is more recent."""
    is_newer = f"{incoming_as_of} IS NOT NULL AND ({current_as_of} > {incoming_as_of}) IS NOT TRUE"
    return f"if({is_newer}, {incoming}, {current})"


def build_initial_contacts(suppliers: DataFrame) -> DataFrame:
    """Build the initial contact table, with one row per existing supplier."""
    return suppliers.selectExpr(
        "supplier_name",
        "supplier_id AS stored_id",
        "'unchanged' AS action",
        *CONTACT_FIELDS,
        *(f"CAST(NULL AS {_AS_OF_TYPE}) AS {field}_as_of" for field in CONTACT_FIELDS),
    )


def merge_contacts(contacts: DataFrame, extract: DataFrame) -> DataFrame:
    """Update each contact field to its latest non-null value and insert new supplier names."""

    def latest_non_null_expr(field: str) -> str:
        versioned_value = struct(as_of=RECENCY, value=f"supp_{field}")
        return f"max({versioned_value}) FILTER (WHERE supp_{field} IS NOT NULL) AS new_{field}"

    updates = (
        extract.filter("supplier_name IS NOT NULL")
        .groupBy("supplier_name")
        .agg(*exprs(*map(latest_non_null_expr, CONTACT_FIELDS)))
    )

    def merge_expr(field: str, current: str, member: str) -> str:
        return _latest_value_expr(
            current, f"{field}_as_of", f"new_{field}.{member}", f"new_{field}.as_of"
        )

    values = {field: merge_expr(field, field, "value") for field in CONTACT_FIELDS}
    return lookup_join(
        contacts, updates, "supplier_name", "stored_id", "full"
    ).selectExpr(
        "supplier_name",
        "stored_id",
        _merge_action_expr(
            " OR ".join(f"{value} IS DISTINCT FROM {f}" for f, value in values.items())
        ),
        *(f"{value} AS {field}" for field, value in values.items()),
        *(
            f"{merge_expr(f, f'{f}_as_of', 'as_of')} AS {f}_as_of"
            for f in CONTACT_FIELDS
        ),
    )


def build_initial_statuses(
    invoices: DataFrame, orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Build the initial register from the status and hold reason of each invoice's last row."""
    enriched = with_order(
        invoices, with_supplier(orders, suppliers, "supplier_name"), "supplier_name"
    )
    return (
        enriched.filter(HAS_INVOICE_KEY)
        .groupBy(*INVOICE_KEY)
        .agg(*exprs(f"max_by({_STATUS_STRUCT}, invoice_id) AS last"))
        .selectExpr(
            *INVOICE_KEY,
            "last.*",
            "string(NULL) AS previous_status",
            "'unchanged' AS action",
            f"CAST(NULL AS {_AS_OF_TYPE}) AS status_as_of",
        )
    )


def merge_statuses(register: DataFrame, extract: DataFrame) -> DataFrame:
    """Merge each invoice's latest extract row with a non-null status into the register."""
    updates = (
        extract.filter(f"{HAS_INVOICE_KEY} AND invoice_status IS NOT NULL")
        .groupBy(*INVOICE_KEY)
        .agg(
            *exprs(
                f"max_by({_STATUS_STRUCT}, {RECENCY}) AS news",
                f"max({RECENCY}) AS news_as_of",
            )
        )
    )
    latest_status = _latest_value_expr(
        _STATUS_STRUCT, "status_as_of", "news", "news_as_of"
    )
    return register.join(updates, INVOICE_KEY, "full").selectExpr(
        *INVOICE_KEY,
        f"{latest_status}.invoice_status AS invoice_status",
        f"{latest_status}.invoice_hold_reason AS invoice_hold_reason",
        "invoice_status AS previous_status",
        _merge_action_expr(f"{latest_status} != {_STATUS_STRUCT}"),
        "greatest(status_as_of, news_as_of) AS status_as_of",
    )


def upsert(
    store: Store,
    table: Table,
    initial_df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite a table with its merged rows in one commit, initializing it first if it is new.

    Updates can be merged in any order and more than once, so a failed run is safe to retry.
    """
    if not store.parts(table):
        initial_change = store.begin(f"{table.name}/{INITIAL_CHANGE_ID}")
        initial_change.append(table, initial_df)
        initial_change.commit()
    change = store.begin(f"{table.name}/merge-{store.version}")
    change.replace(table, merge(store.read(table)))
    change.commit()
    return store.read(table).drop(
        *(name for name in table.columns if name.endswith("_as_of"))
    )


def upsert_supplier_contacts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each supplier's latest contact name, number and email into a table at ``out_dir``."""
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir or new_folder_path(spark, "contacts"))
    initial_df = build_initial_contacts(tables.suppliers)
    return upsert(
        store, CONTACTS, initial_df, lambda df: merge_contacts(df, tables.extract)
    )


def upsert_invoice_statuses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each invoice's latest status and hold reason into the register at ``out_dir``."""
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir or new_folder_path(spark, "register"))
    initial_df = build_initial_statuses(
        tables.invoices, tables.orders, tables.suppliers
    )
    return upsert(
        store,
        INVOICE_REGISTER,
        initial_df,
        lambda df: merge_statuses(df, tables.extract),
    )
