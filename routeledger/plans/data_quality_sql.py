"""DuckDB reference queries for the data quality jobs.

The rules are defined independently here to catch mistakes in the constraint declarations.
"""

_PRIMARY_KEYS = {
    "vendor_master": "vendor_id",
    "vendor_contacts": "contact_id",
    "purchase_orders": "order_id",
    "order_lines": "order_line_id",
    "receipts": "receipt_id",
    "receipt_lines": "receipt_line_id",
}
_REQUIRED_COLUMNS = {
    "vendor_master": ("tax_id", "legal_name", "is_active", "registered_on"),
    "vendor_contacts": ("vendor_id", "full_name", "is_primary"),
    "purchase_orders": (
        "order_no",
        "issued_on",
        "status",
        "subtotal",
        "tax",
        "total",
        "vendor_id",
        "user_id",
    ),
    "order_lines": ("order_id", "sku_id", "qty_ordered", "qty_received", "unit_price"),
    "receipts": ("order_id", "receipt_no", "received_at", "status", "user_id"),
    "receipt_lines": (
        "receipt_id",
        "order_line_id",
        "qty_received",
        "paid_price",
        "lot_no",
        "expires_on",
    ),
}
_MAX_LENGTHS = {
    "vendor_master": dict(
        tax_id=11,
        legal_name=150,
        trade_name=150,
        address=200,
        phone=9,
        email=100,
        website=100,
        payment_terms=50,
    ),
    "vendor_contacts": dict(full_name=100, job_title=80, phone=9, mobile=9, email=100),
    "purchase_orders": dict(order_no=20, status=20, note=300),
    "receipts": dict(receipt_no=20, invoice_no=30, note=300, status=20),
    "receipt_lines": dict(lot_no=50),
}
_FOREIGN_KEYS = {
    "vendor_contacts": dict(vendor_id="vendor_master"),
    "purchase_orders": dict(vendor_id="vendor_master", user_id="staff_users"),
    "order_lines": dict(order_id="purchase_orders", sku_id="sku_catalog"),
    "receipts": dict(order_id="purchase_orders", user_id="staff_users"),
    "receipt_lines": dict(
        receipt_id="receipts", order_line_id="order_lines", lot_id="stock_lots"
    ),
}

KNOWN_TERMS = "(payment_terms IN ('Contado', 'Credito 15 dias', 'Credito 30 dias', 'Credito 45 dias', 'Credito 60 dias'))"
KNOWN_ORDER_STATUS = (
    "status IN ('Pendiente', 'Aprobada', 'Recibida', 'Recibida parcial', 'Anulada')"
)


def _violations_sql(table: str, rule: str, condition: str) -> str:
    return f"""
    SELECT DISTINCT '{table}' AS table_name, '{rule}' AS rule, {_PRIMARY_KEYS[table]} AS row_id
    FROM {table} WHERE {condition}"""


def _duplicate_keys_sql(table: str, rule: str, *key_cols: str) -> str:
    return f"""
    SELECT '{table}', '{rule}', {_PRIMARY_KEYS[table]}, count(*) OVER (PARTITION BY {", ".join(key_cols)}) AS copies
    FROM (SELECT DISTINCT * FROM {table}) WHERE {" AND ".join(f"{col} IS NOT NULL" for col in key_cols)}
    QUALIFY copies > 1"""


def _union(*queries: str) -> str:
    return "\nUNION ALL\n".join(queries)


CHECK_NOT_NULL = _union(
    *(
        _violations_sql(table, col, f"{col} IS NULL")
        for table in _REQUIRED_COLUMNS
        for col in _REQUIRED_COLUMNS[table]
    )
)

CHECK_TYPES = _union(
    *(
        _violations_sql(table, col, f"length(rtrim({col}, ' ')) > {max_length}")
        for table, max_lengths in _MAX_LENGTHS.items()
        for col, max_length in max_lengths.items()
    ),
    *(
        _violations_sql("purchase_orders", col, f"abs({col}) >= 10000000000")
        for col in ("subtotal", "tax", "total")
    ),
    _violations_sql(
        "vendor_master",
        "registered_on",
        r"""registered_on IS NOT NULL AND NOT (regexp_full_match(registered_on, '\d{4}-\d\d-\d\d')
            AND registered_on >= '0001' AND TRY_CAST(registered_on AS DATE) IS NOT NULL)""",
    ),
)

CHECK_DOMAIN = _union(
    _violations_sql("vendor_master", "payment_terms", f"NOT {KNOWN_TERMS}"),
    _violations_sql("purchase_orders", "status", f"NOT {KNOWN_ORDER_STATUS}"),
    _violations_sql(
        "receipts", "status", "status NOT IN ('Completa', 'Parcial', 'Con observacion')"
    ),
)

CHECK_LENGTH = _violations_sql(
    "vendor_master", "tax_id_length", "length(rtrim(tax_id, ' ')) <> 11"
)

CHECK_RANGE = _union(
    _violations_sql("order_lines", "qty_ordered", "qty_ordered <= 0"),
    _violations_sql("order_lines", "unit_price", "unit_price <= 0"),
    _violations_sql(
        "order_lines", "qty_received", "qty_received < 0 OR qty_received > qty_ordered"
    ),
    _violations_sql("receipt_lines", "qty_received", "qty_received <= 0"),
    _violations_sql("receipt_lines", "paid_price", "paid_price <= 0"),
)

CHECK_DATE_ORDER = _violations_sql(
    "purchase_orders", "date_order", "expected_on < issued_on"
)

CHECK_VALUE_RULES = _union(CHECK_DOMAIN, CHECK_LENGTH, CHECK_RANGE, CHECK_DATE_ORDER)

CHECK_SHELF_LIFE = _union(
    _violations_sql("receipt_lines", "expires_on", "expires_on <= DATE '2026-07-01'"),
    _violations_sql("receipt_lines", "made_on", "made_on > DATE '2026-07-01'"),
)

CHECK_UNIQUE = _union(
    *(
        f"""SELECT '{table}' AS table_name, 'primary_key' AS rule, {id_col} AS row_id, count(*) AS copies
            FROM {table} GROUP BY {id_col} HAVING copies > 1"""
        for table, id_col in _PRIMARY_KEYS.items()
    ),
    _duplicate_keys_sql("vendor_master", "tax_id", "tax_id"),
    _duplicate_keys_sql("purchase_orders", "order_no", "order_no"),
    _duplicate_keys_sql("order_lines", "order_sku", "order_id", "sku_id"),
    _duplicate_keys_sql("receipts", "receipt_no", "receipt_no"),
)

CHECK_FOREIGN_KEYS = _union(
    *(
        _violations_sql(
            table, fk, f"{fk} IS NOT NULL AND {fk} NOT IN (SELECT {fk} FROM {parent})"
        )
        for table, parents in _FOREIGN_KEYS.items()
        for fk, parent in parents.items()
    )
)
