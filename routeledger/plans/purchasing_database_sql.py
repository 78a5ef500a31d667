"""DuckDB reference queries for the purchasing database jobs."""

from routeledger.plans.data_quality_sql import (
    CHECK_NOT_NULL,
    CHECK_SHELF_LIFE,
    CHECK_TYPES,
    CHECK_VALUE_RULES,
)
from routeledger.plans.purchasing_reports_sql import (
    ACTIVE_VENDORS,
    ORDER_LINE_DETAILS,
    ORDER_OVERVIEW,
)


def _load_ctes(
    table: str, id_col: str, unique: str, batch_key: str, **parents: str
) -> str:
    """Build the CTEs `judged_<table>` (each row's verdict) and `loaded_<table>` (rows from fully valid batches)."""
    orphan_condition = " OR ".join(
        f"({fk} IS NOT NULL AND {fk} NOT IN (SELECT {fk} FROM {parent}))"
        for fk, parent in parents.items()
    )
    return f"""
    judged_{table} AS (
        SELECT *, {id_col} = min({id_col}) OVER (PARTITION BY fault, {unique}) AS is_first,
               coalesce(fault, if(is_first, 'loaded', 'duplicate')) AS verdict
        FROM (SELECT *, CASE WHEN {id_col} IN (SELECT row_id FROM invalid WHERE table_name = '{table}') THEN 'invalid'
                             WHEN {orphan_condition or "false"} THEN 'orphan' END AS fault
              FROM (SELECT DISTINCT * FROM {table}))
    ),
    loaded_{table} AS (FROM judged_{table} QUALIFY bool_and(verdict = 'loaded') OVER (PARTITION BY {batch_key}))"""


def _row_counts_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS object_name, count(*) FILTER (verdict = 'loaded') AS row_count,
           count(*) FILTER (verdict = 'invalid') AS invalid_rows, count(*) FILTER (verdict = 'orphan') AS orphan_rows,
           count(*) FILTER (verdict = 'duplicate') AS duplicate_rows
    FROM judged_{table}"""


_LOAD_SPECS = {
    "vendor_master": ("vendor_id", "tax_id", {}),
    "vendor_contacts": (
        "contact_id",
        "contact_id",
        dict(vendor_id="loaded_vendor_master"),
    ),
    "purchase_orders": (
        "order_id",
        "order_no",
        dict(vendor_id="loaded_vendor_master", user_id="staff_users"),
    ),
    "order_lines": (
        "order_line_id",
        "order_id, sku_id",
        dict(order_id="loaded_purchase_orders", sku_id="sku_catalog"),
    ),
    "receipts": (
        "receipt_id",
        "receipt_no",
        dict(order_id="loaded_purchase_orders", user_id="staff_users"),
    ),
    "receipt_lines": (
        "receipt_line_id",
        "receipt_line_id",
        dict(
            receipt_id="loaded_receipts",
            order_line_id="loaded_order_lines",
            lot_id="stock_lots",
        ),
    ),
}

_BATCH_KEYS = {table: id_col for table, (id_col, _, _) in _LOAD_SPECS.items()}
_BATCH_KEYS |= {
    "vendor_contacts": "vendor_id",
    "order_lines": "order_id",
    "receipt_lines": "receipt_id",
}

_INVALID = " UNION ALL ".join(
    [CHECK_NOT_NULL, CHECK_TYPES, CHECK_VALUE_RULES, CHECK_SHELF_LIFE]
)

LOADED_TABLES = f"""
invalid AS ({_INVALID}),
{",".join(_load_ctes(table, id_col, unique, id_col, **parents) for table, (id_col, unique, parents) in _LOAD_SPECS.items())}
"""

# Expected output of `append_rows` on a new database, excluding the names of the violated rules.
INSERTED_BATCHES = f"""
WITH invalid AS ({_INVALID}),
{",".join(_load_ctes(table, id_col, unique, _BATCH_KEYS[table], **parents) for table, (id_col, unique, parents) in _LOAD_SPECS.items())}
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, min({_LOAD_SPECS[table][0]}) AS batch_id, count(*) AS row_count,
               count(*) FILTER (verdict <> 'loaded') AS bad_rows, bad_rows = 0 AS accepted
        FROM judged_{table} GROUP BY {batch_key}"""
    for table, batch_key in _BATCH_KEYS.items()
)

REOPEN_PURCHASING_DATABASE = f"""
WITH {LOADED_TABLES}
SELECT order_id, order_no, legal_name AS vendor_name, first_name || ' ' || last_name AS created_by,
       total::DECIMAL(12, 2) AS total, coalesce(line_count, 0) AS line_count,
       coalesce(pending, 0)::BIGINT AS units_pending, coalesce(amount, 0)::DECIMAL(31, 2) AS lines_subtotal,
       if(is_active, coalesce(contacts, 0), NULL) AS primary_contacts
FROM loaded_purchase_orders JOIN loaded_vendor_master USING (vendor_id) JOIN staff_users USING (user_id)
LEFT JOIN (SELECT order_id, count(*) AS line_count, sum(qty_ordered - qty_received) AS pending,
                  sum(qty_ordered * unit_price::DECIMAL(25, 2)) AS amount
           FROM loaded_order_lines GROUP BY order_id) USING (order_id)
LEFT JOIN (SELECT vendor_id, count(*) AS contacts FROM loaded_vendor_contacts WHERE is_primary GROUP BY vendor_id)
USING (vendor_id)
"""

REBUILD_PURCHASING_DATABASE = f"""
WITH {LOADED_TABLES}
{" UNION ALL ".join(map(_row_counts_sql, _LOAD_SPECS))}
UNION ALL SELECT 'order_overview', count(*), 0, 0, 0 FROM loaded_purchase_orders
UNION ALL SELECT 'order_line_details', count(*), 0, 0, 0 FROM loaded_order_lines
UNION ALL SELECT 'active_vendors', count(*), 0, 0, 0
FROM loaded_vendor_master LEFT JOIN (FROM loaded_vendor_contacts WHERE is_primary) USING (vendor_id) WHERE is_active
"""

REGISTER_VIEWS = f"""
SELECT 'order_overview' AS view_name, count(*) AS row_count FROM ({ORDER_OVERVIEW})
UNION ALL SELECT 'order_line_details', count(*) FROM ({ORDER_LINE_DETAILS})
UNION ALL SELECT 'active_vendors', count(*) FROM ({ACTIVE_VENDORS})
"""
