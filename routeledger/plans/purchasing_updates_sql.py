"""DuckDB reference queries for the jobs that update purchasing tables."""

from routeledger.plans.data_quality_sql import KNOWN_TERMS
from routeledger.plans.purchasing_reports_sql import DISTINCT_FEEDS

APPEND_ORDER_LINE_BATCHES = f"""
WITH {DISTINCT_FEEDS},
judged AS (
    SELECT *, coalesce(
        order_id IN (SELECT order_id FROM placed) AND sku_id IN (SELECT sku_id FROM sku_catalog)
        AND qty_ordered > 0 AND unit_price > 0 AND count(*) OVER (PARTITION BY order_id, sku_id) = 1, false) AS good
    FROM lines WHERE order_id IS NOT NULL
)
SELECT order_id, count(*) AS line_count, count(*) FILTER (NOT good) AS bad_lines, bool_and(good) AS accepted,
       if(accepted, sum(line_value), 0)::DECIMAL(31, 2) AS stored_subtotal
FROM judged GROUP BY order_id
"""

ASSIGN_LINE_IDS = f"""
WITH {DISTINCT_FEEDS}
SELECT order_line_id, if(issued_on < DATE '2026-01-01', 1, 2) AS batch_no,
       row_number() OVER (ORDER BY batch_no, order_id NULLS LAST, sku_id NULLS LAST, order_line_id) AS new_id
FROM lines LEFT JOIN placed USING (order_id)
"""

UPSERT_VENDORS = f"""
WITH sound AS (
    SELECT * REPLACE (rtrim(tax_id, ' ') AS tax_id) FROM vendor_master
    WHERE length(rtrim(tax_id, ' ')) = 11 AND legal_name IS NOT NULL AND coalesce({KNOWN_TERMS}, true)
)
SELECT tax_id, row_number() OVER (ORDER BY min(vendor_id)) AS new_id, arg_max(legal_name, vendor_id) AS legal_name,
       arg_max(trade_name, vendor_id) AS trade_name, arg_max(payment_terms, vendor_id) AS payment_terms,
       coalesce(arg_max(is_active, vendor_id), true) AS is_active, DATE '2026-07-01' AS registered_on,
       count(*) AS source_rows
FROM sound GROUP BY tax_id
"""

UNREGISTERED_GOODS = """
posted AS (
    SELECT sku_id, lot_no, sum(g.qty_received)::BIGINT AS added, min(expires_on) AS expires_on, min(made_on) AS made_on,
           min(receipt_line_id) AS first_line
    FROM goods g JOIN lines USING (order_line_id)
    WHERE lot_id IS NULL AND g.qty_received > 0 AND lot_no IS NOT NULL AND sku_id IS NOT NULL
    GROUP BY sku_id, lot_no
)"""

UPSERT_STOCK_LOTS = f"""
WITH {DISTINCT_FEEDS}, {UNREGISTERED_GOODS},
matches AS (
    SELECT min(lot_id) AS lot_id, added FROM posted JOIN stock_lots USING (sku_id, lot_no)
    GROUP BY sku_id, lot_no, added
)
SELECT lot_id, sku_id, lot_no, expires_on, made_on, if(added IS NULL, qty, coalesce(qty, 0) + added) AS qty,
       if(added IS NULL, 'kept', 'updated') AS action
FROM stock_lots LEFT JOIN matches USING (lot_id)
UNION ALL
SELECT (SELECT coalesce(max(lot_id), 0) FROM stock_lots) + row_number() OVER (ORDER BY first_line),
       sku_id, lot_no, expires_on, made_on, added, 'inserted'
FROM posted ANTI JOIN stock_lots USING (sku_id, lot_no)
"""

POST_RECEIPTS_TO_ORDERS = f"""
WITH {DISTINCT_FEEDS}
SELECT order_id, status AS old_status,
       CASE WHEN status = 'Anulada' THEN status WHEN bool_and(delivered = f.qty_ordered) THEN 'Recibida'
            WHEN bool_or(delivered > 0) THEN 'Recibida parcial' ELSE status END AS new_status,
       coalesce(sum(f.qty_ordered), 0)::BIGINT AS qty_ordered, coalesce(sum(delivered), 0)::BIGINT AS qty_received,
       count(*) FILTER (delivered IS DISTINCT FROM f.qty_received) AS lines_changed
FROM placed LEFT JOIN filled f USING (order_id) GROUP BY order_id, status
"""

MERGE_ORDER_TOTALS = f"""
WITH {DISTINCT_FEEDS},
derived AS (
    SELECT order_id, coalesce(sum(line_value), 0)::DECIMAL(31, 2) AS net, round(net * 0.18, 2)::DECIMAL(31, 2) AS levy,
           (net + levy)::DECIMAL(31, 2) AS gross
    FROM placed LEFT JOIN priced USING (order_id) GROUP BY order_id
)
SELECT order_id, net AS subtotal, levy AS tax, gross AS total,
       CASE WHEN o.subtotal = net AND o.tax = levy AND o.total = gross THEN 'kept'
            WHEN o.subtotal = 0 AND o.tax = 0 AND o.total = 0 THEN 'filled' ELSE 'corrected' END AS action
FROM placed o JOIN derived USING (order_id)
"""
