"""Table schemas for the purchase order model: columns, types and constraints.

Parquet enforces neither NOT NULL nor length constraints, so the load and data quality jobs check
the constraints declared here. In every table, an empty string is treated as null.
"""

from __future__ import annotations

from dataclasses import dataclass

MONEY = "decimal(24,6)"
MONEY_SUM = "decimal(34,6)"
# Holds the mean of two amounts without rounding.
HALF_MONEY = "decimal(25,7)"


@dataclass(frozen=True)
class Field:
    """A column definition; ``max_length`` counts Unicode code points."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table name and its schema."""

    name: str
    fields: tuple[Field, ...] = ()

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def text_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.type == "string"]

    @property
    def id_columns(self) -> list[str]:
        return [name for name in self.columns if name.endswith("_id")]

    @property
    def key(self) -> str:
        """The primary key, which is always the first column."""
        return self.fields[0].name

    @property
    def amount(self) -> str | None:
        """The money column, if the table has one."""
        return next((field.name for field in self.fields if field.type == MONEY), None)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def with_columns(self, **types: str) -> Table:
        """Return a copy of the table with additional columns, given as ``name=type``."""
        return Table(
            self.name, self.fields + tuple(Field(*column) for column in types.items())
        )

    def renamed(self, name: str) -> Table:
        return Table(name, self.fields)


SUPPLIERS = Table(
    "po_suppliers",
    (
        Field("supplier_id", "bigint", required=True),
        Field("supplier_name", required=True, max_length=255),
        Field("contact_name", max_length=255),
        Field("address", max_length=500),
        Field("town", max_length=100),
        Field("country", max_length=100),
        Field("contact_number", max_length=50),
        Field("email", max_length=255),
    ),
)

ORDERS = Table(
    "po_orders",
    (
        Field("order_id", "bigint", required=True),
        Field("supplier_id", "bigint", required=True),
        Field("order_ref", required=True, max_length=50),
        Field("order_date", "date", required=True),
        Field("order_total_amount", MONEY),
        Field("order_description", max_length=500),
        Field("order_status", max_length=100),
    ),
)

ITEMS = Table(
    "po_items",
    (
        Field("item_id", "bigint", required=True),
        Field("order_id", "bigint", required=True),
        Field("item_description", max_length=500),
        Field("item_amount", MONEY),
    ),
)

INVOICES = Table(
    "po_invoices",
    (
        Field("invoice_id", "bigint", required=True),
        Field("order_id", "bigint", required=True),
        Field("invoice_reference", max_length=100),
        Field("invoice_date", "date"),
        Field("invoice_status", max_length=100),
        Field("invoice_hold_reason", max_length=255),
        Field("invoice_amount", MONEY),
        Field("invoice_description", max_length=500),
    ),
)

MODEL_TABLES = (SUPPLIERS, ORDERS, ITEMS, INVOICES)

# (child, parent) pairs. Each foreign key has the same name as the parent's primary key.
FOREIGN_KEYS = ((ORDERS, SUPPLIERS), (ITEMS, ORDERS), (INVOICES, ORDERS))

# The flat staging table. ``src_seq`` is a unique sequence number assigned at ingestion,
# ``batch_id`` is the row's ingestion batch and ``recorded_at`` is when the source wrote the row.
EXTRACT = Table("po_extract").with_columns(
    src_seq="bigint",
    batch_id="bigint",
    recorded_at="timestamp",
    order_ref="string",
    order_date="string",
    supplier_name="string",
    supp_contact_name="string",
    supp_address="string",
    supp_contact_number="string",
    supp_email="string",
    order_total_amount="string",
    order_description="string",
    order_status="string",
    order_line_amount="string",
    invoice_reference="string",
    invoice_date="string",
    invoice_status="string",
    invoice_hold_reason="string",
    invoice_amount="string",
    invoice_description="string",
)

EXTRACT_AMOUNTS = ("order_total_amount", "order_line_amount", "invoice_amount")
EXTRACT_DATES = ("order_date", "invoice_date")

# Raw CSV extract files, one row per line.
FILE_LINES = Table("po_file_lines").with_columns(
    file_name="string", line_no="bigint", line="string"
)

# Manual corrections entered after a load. The entry with the higher id takes precedence.
CORRECTIONS = Table("po_corrections").with_columns(
    correction_id="bigint",
    src_seq="bigint",
    field="string",
    new_value="string",
    corrected_at="timestamp",
)
RENAMES = Table("po_supplier_renames").with_columns(
    rename_id="bigint",
    supplier_id="bigint",
    new_name="string",
    corrected_at="timestamp",
)
