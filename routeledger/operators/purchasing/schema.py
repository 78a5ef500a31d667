"""Declarative schemas for the six purchasing tables: column types, defaults and constraints.

Parquet enforces none of these, so `checks` and `loading` enforce them from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

# Allowed payment terms, mapped to their credit period in days.
CREDIT_DAYS = {
    "Contado": 0,
    "Credito 15 dias": 15,
    "Credito 30 dias": 30,
    "Credito 45 dias": 45,
    "Credito 60 dias": 60,
}

# Allowed order and receipt statuses.
ORDER_STATUSES = ("Pendiente", "Aprobada", "Recibida", "Recibida parcial", "Anulada")
PENDING, APPROVED, RECEIVED, PARTLY_RECEIVED, CANCELLED = ORDER_STATUSES
RECEIPT_STATUSES = ("Completa", "Parcial", "Con observacion")
COMPLETE, PARTIAL, FLAGGED = RECEIPT_STATUSES

# Sentinel for columns that default to the insert time.
NOW = object()


@dataclass(frozen=True)
class Field:
    """A column definition. If `parent` is set, the column is a foreign key to that table."""

    name: str
    type: str
    required: bool = False
    default: object = None
    parent: str | None = None

    @property
    def width(self) -> int | None:
        return (
            int(self.type.removeprefix("varchar(")[:-1])
            if self.type.startswith("varchar(")
            else None
        )

    @property
    def value_type(self) -> str:
        """The column's DataFrame type, with `varchar(n)` mapped to `string`."""
        return "string" if self.width else self.type


@dataclass(frozen=True)
class Check:
    """A CHECK constraint in Spark SQL, where `as_of` is the load date. Rows pass if the condition is true or null."""

    name: str
    kind: str
    condition: str


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first field is the primary key, and the `unique` columns together form a unique key.

    Rows with the same `batch_key` value are sent together as a single insert.
    """

    name: str
    fields: tuple[Field, ...]
    checks: tuple[Check, ...] = ()
    unique: tuple[str, ...] = ()
    unique_rule: str | None = None
    batch_key: str | None = None

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


def _domain_check(column: str, allowed_values: tuple[str, ...]) -> Check:
    return Check(column, "domain", f"{column} IN {allowed_values}")


VENDORS = TableSpec(
    "vendor_master",
    fields=(
        Field("vendor_id", "bigint", required=True),
        Field("tax_id", "varchar(11)", required=True),
        Field("legal_name", "varchar(150)", required=True),
        Field("trade_name", "varchar(150)"),
        Field("address", "varchar(200)"),
        Field("phone", "varchar(9)"),
        Field("email", "varchar(100)"),
        Field("website", "varchar(100)"),
        Field("payment_terms", "varchar(50)"),
        Field("is_active", "boolean", required=True, default=True),
        Field("registered_on", "date", required=True, default=NOW),
    ),
    checks=(
        Check("tax_id_length", "length", "length(rtrim(tax_id)) = 11"),
        _domain_check("payment_terms", tuple(CREDIT_DAYS)),
    ),
    unique=("tax_id",),
    unique_rule="tax_id",
)

CONTACTS = TableSpec(
    "vendor_contacts",
    fields=(
        Field("contact_id", "bigint", required=True),
        Field("vendor_id", "bigint", required=True, parent="vendor_master"),
        Field("full_name", "varchar(100)", required=True),
        Field("job_title", "varchar(80)"),
        Field("phone", "varchar(9)"),
        Field("mobile", "varchar(9)"),
        Field("email", "varchar(100)"),
        Field("is_primary", "boolean", required=True, default=False),
    ),
    batch_key="vendor_id",
)

ORDERS = TableSpec(
    "purchase_orders",
    fields=(
        Field("order_id", "bigint", required=True),
        Field("order_no", "varchar(20)", required=True),
        Field("issued_on", "date", required=True, default=NOW),
        Field("expected_on", "date"),
        Field("status", "varchar(20)", required=True, default=PENDING),
        Field("note", "varchar(300)"),
        Field("subtotal", "decimal(12,2)", required=True, default=0),
        Field("tax", "decimal(12,2)", required=True, default=0),
        Field("total", "decimal(12,2)", required=True, default=0),
        Field("vendor_id", "bigint", required=True, parent="vendor_master"),
        Field("user_id", "bigint", required=True, parent="staff_users"),
    ),
    checks=(
        _domain_check("status", ORDER_STATUSES),
        Check("date_order", "date_order", "expected_on >= issued_on"),
    ),
    unique=("order_no",),
    unique_rule="order_no",
)

ORDER_LINES = TableSpec(
    "order_lines",
    fields=(
        Field("order_line_id", "bigint", required=True),
        Field("order_id", "bigint", required=True, parent="purchase_orders"),
        Field("sku_id", "bigint", required=True, parent="sku_catalog"),
        Field("qty_ordered", "int", required=True),
        Field("qty_received", "int", required=True, default=0),
        Field("unit_price", "decimal(10,2)", required=True),
    ),
    checks=(
        Check("qty_ordered", "range", "qty_ordered > 0"),
        Check("unit_price", "range", "unit_price > 0"),
        Check("qty_received", "range", "qty_received BETWEEN 0 AND qty_ordered"),
    ),
    unique=("order_id", "sku_id"),
    unique_rule="order_sku",
    batch_key="order_id",
)

RECEIPTS = TableSpec(
    "receipts",
    fields=(
        Field("receipt_id", "bigint", required=True),
        Field("order_id", "bigint", required=True, parent="purchase_orders"),
        Field("receipt_no", "varchar(20)", required=True),
        Field("received_at", "timestamp_ntz", required=True, default=NOW),
        Field("invoice_no", "varchar(30)"),
        Field("note", "varchar(300)"),
        Field("status", "varchar(20)", required=True, default=COMPLETE),
        Field("user_id", "bigint", required=True, parent="staff_users"),
    ),
    checks=(_domain_check("status", RECEIPT_STATUSES),),
    unique=("receipt_no",),
    unique_rule="receipt_no",
)

RECEIPT_LINES = TableSpec(
    "receipt_lines",
    fields=(
        Field("receipt_line_id", "bigint", required=True),
        Field("receipt_id", "bigint", required=True, parent="receipts"),
        Field("order_line_id", "bigint", required=True, parent="order_lines"),
        Field("qty_received", "int", required=True),
        Field("paid_price", "decimal(10,2)", required=True),
        Field("lot_no", "varchar(50)", required=True),
        Field("expires_on", "date", required=True),
        Field("made_on", "date"),
        Field("lot_id", "bigint", parent="stock_lots"),
    ),
    checks=(
        Check("qty_received", "range", "qty_received > 0"),
        Check("paid_price", "range", "paid_price > 0"),
        Check("expires_on", "shelf_life", "expires_on > as_of"),
        Check("made_on", "shelf_life", "made_on <= as_of"),
    ),
    batch_key="receipt_id",
)

# Tables in each tier depend only on earlier tiers and on externally managed master data.
LOAD_TIERS = ((VENDORS,), (CONTACTS, ORDERS), (ORDER_LINES, RECEIPTS), (RECEIPT_LINES,))
TABLES = tuple(spec for tier in LOAD_TIERS for spec in tier)
MASTER_DATA = ("staff_users", "sku_catalog", "stock_lots")
