"""DuckDB SQL queries that reproduce the final results of the streaming jobs."""

from routeledger.plans.data_quality_sql import KNOWN_ORDER_STATUS
from routeledger.plans.purchasing_reports_sql import DISTINCT_FEEDS
from routeledger.plans.purchasing_updates_sql import UNREGISTERED_GOODS
from routeledger.plans.search_logs_sql import SCORED_LOG

STREAM_ORDER_INTAKE = f"""
WITH {DISTINCT_FEEDS},
checked AS (
    SELECT order_id, [
        if(order_no IS NULL OR issued_on IS NULL OR status IS NULL OR subtotal + tax + total IS NULL
           OR vendor_id IS NULL OR user_id IS NULL, 'missing', NULL),
        if(NOT {KNOWN_ORDER_STATUS}, 'status', NULL),
        if(expected_on < issued_on, 'dates', NULL),
        if(vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM vendor_master), 'vendor', NULL),
        if(user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM staff_users), 'user', NULL)
    ] AS found
    FROM placed
)
SELECT order_id, list_count(found) = 0 AS accepted, list_filter(found, lambda fault: fault IS NOT NULL) AS faults
FROM checked
"""

STREAM_DAILY_RECEIPTS = f"""
WITH {DISTINCT_FEEDS}
SELECT received_on, count(*) AS receipt_count, count(*) FILTER (status = 'Completa') AS complete_count,
       count(*) FILTER (status = 'Parcial') AS partial_count,
       count(*) FILTER (status = 'Con observacion') AS flagged_count,
       receipt_count - complete_count - partial_count - flagged_count AS other_count
FROM arrivals WHERE received_on IS NOT NULL GROUP BY received_on
"""

STREAM_LINE_FULFILMENT = f"""
WITH {DISTINCT_FEEDS}
SELECT order_line_id, count(*) AS delivery_count, sum(g.qty_received)::BIGINT AS qty_delivered,
       qty_ordered - qty_delivered AS qty_pending,
       CASE sign(qty_pending) WHEN 1 THEN 'partial' WHEN 0 THEN 'complete' ELSE 'over' END AS progress
FROM goods g JOIN lines USING (order_line_id) WHERE g.qty_received > 0 AND qty_ordered > 0
GROUP BY order_line_id, qty_ordered
"""

STREAM_ORDER_DELIVERIES = f"""
WITH {DISTINCT_FEEDS}
SELECT receipt_id, order_id, vendor_id, (received_on - issued_on)::INTEGER AS lead_days,
       received_on > expected_on AS is_late
FROM arrivals JOIN placed USING (order_id) WHERE lead_days BETWEEN 0 AND 90
"""

STREAM_LOT_BALANCES = f"""
WITH {DISTINCT_FEEDS}, {UNREGISTERED_GOODS},
opening AS (
    SELECT sku_id, lot_no, sum(coalesce(qty, 0))::BIGINT AS held FROM stock_lots
    WHERE sku_id IS NOT NULL AND lot_no IS NOT NULL GROUP BY ALL
)
SELECT sku_id, lot_no, coalesce(held, 0) AS opening_qty, coalesce(added, 0) AS added_qty,
       opening_qty + added_qty AS qty, held IS NULL AS is_new
FROM opening FULL JOIN posted USING (sku_id, lot_no)
"""

STREAM_BEST_ROUTES = f"""
WITH {SCORED_LOG},
logs AS (SELECT route_id, count(*) AS valid_count, max(generation) AS last_generation FROM scored GROUP BY ALL)
SELECT route_id, generation AS best_generation, visits, dist_m AS best_m, valid_count, last_generation
FROM best JOIN logs USING (route_id)
"""
