"""DuckDB reference queries for the purchasing reports."""

DISTINCT_FEEDS = """
placed AS (SELECT DISTINCT * FROM purchase_orders),
live AS (FROM placed WHERE status IS DISTINCT FROM 'Anulada'),
lines AS (SELECT DISTINCT *, (qty_ordered * unit_price::DECIMAL(21, 2))::DECIMAL(21, 2) AS line_value FROM order_lines),
priced AS (FROM lines WHERE qty_ordered > 0 AND unit_price > 0),
arrivals AS (SELECT DISTINCT *, received_at::DATE AS received_on FROM receipts),
goods AS (SELECT DISTINCT * FROM receipt_lines),
filled AS (
    SELECT *, least(qty_ordered, coalesce(
        (SELECT sum(g.qty_received) FROM goods g WHERE g.order_line_id = l.order_line_id AND g.qty_received > 0), 0))
        AS delivered
    FROM lines l WHERE qty_ordered > 0
)"""

ORDER_OVERVIEW = f"""
WITH {DISTINCT_FEEDS}
SELECT order_id, order_no, issued_on, expected_on, status, legal_name AS vendor_name, payment_terms,
       first_name || ' ' || last_name AS created_by, total, note
FROM placed JOIN vendor_master USING (vendor_id) JOIN staff_users USING (user_id)
"""

ORDER_LINE_DETAILS = f"""
WITH {DISTINCT_FEEDS}
SELECT order_line_id, order_no, status AS order_status, product_name, brand_name,
       pack_type || ' x ' || pack_qty || ' ' || pack_unit AS pack_label, qty_ordered, qty_received,
       qty_ordered::BIGINT - qty_received AS qty_pending, unit_price, line_value AS subtotal
FROM lines JOIN placed USING (order_id) JOIN sku_catalog USING (sku_id)
"""

LINE_SUBTOTAL = (
    f"WITH {DISTINCT_FEEDS} SELECT * RENAME (line_value AS subtotal) FROM lines"
)

ACTIVE_VENDORS = """
SELECT vendor_id, tax_id, legal_name, trade_name, payment_terms, v.phone AS vendor_phone, full_name AS contact_name,
       job_title, mobile AS contact_mobile, c.email AS contact_email
FROM vendor_master v LEFT JOIN (FROM vendor_contacts WHERE is_primary) c USING (vendor_id)
WHERE is_active
"""

OVERDUE_BACKLOG = f"""
WITH {DISTINCT_FEEDS},
owed AS (
    SELECT *, qty_ordered::BIGINT - greatest(coalesce(qty_received, 0), 0) AS pending,
           DATE '2026-07-01' - expected_on AS days
    FROM lines JOIN placed USING (order_id)
    WHERE status IN ('Pendiente', 'Aprobada', 'Recibida parcial') AND vendor_id IS NOT NULL
      AND pending > 0 AND unit_price > 0
)
SELECT vendor_id,
       CASE WHEN days > 90 THEN 'over_90' WHEN days > 30 THEN '31_90' WHEN days > 0 THEN '1_30'
            WHEN days <= 0 THEN 'not_due' ELSE 'undated' END AS age_band,
       count(DISTINCT order_id) AS order_count, count(*) AS line_count, sum(pending)::BIGINT AS pending_units,
       sum(pending * unit_price)::DECIMAL(31, 2) AS pending_value
FROM owed GROUP BY ALL
"""

AUDIT_RECEIPTS = f"""
WITH {DISTINCT_FEEDS},
matched AS (
    SELECT receipt_line_id, l.order_id, [
        if(r.order_id <> l.order_id, 'wrong_order', NULL),
        if(o.status = 'Anulada', 'cancelled', NULL),
        if(received_on < issued_on, 'before_issue', NULL),
        if(expires_on <= received_on, 'expired', NULL),
        if(g.qty_received > 0 AND qty_ordered < sum(g.qty_received) FILTER (g.qty_received > 0) OVER (
            PARTITION BY order_line_id ORDER BY received_at NULLS LAST, receipt_line_id), 'over_delivery', NULL)
    ] AS findings
    FROM goods g JOIN arrivals r USING (receipt_id) JOIN lines l USING (order_line_id)
    JOIN placed o ON o.order_id = l.order_id
)
FROM (SELECT receipt_line_id, unnest(findings) AS finding, order_id FROM matched) WHERE finding IS NOT NULL
"""

DUPLICATE_INVOICES = f"""
WITH {DISTINCT_FEEDS}
SELECT vendor_id, upper(regexp_replace(invoice_no, '[^A-Za-z0-9]', '', 'g')) AS invoice_key,
       list(receipt_id ORDER BY receipt_id) AS receipt_ids, count(DISTINCT order_id) AS order_count,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM arrivals JOIN placed USING (order_id)
WHERE vendor_id IS NOT NULL AND invoice_key <> ''
GROUP BY ALL HAVING count(*) > 1
"""

PRICE_VARIANCE = f"""
WITH {DISTINCT_FEEDS}
SELECT vendor_id, date_trunc('month', received_on)::DATE AS month_start, count(*) AS line_count,
       count(*) FILTER (paid_price > unit_price) AS dearer_lines,
       count(*) FILTER (paid_price < unit_price) AS cheaper_lines,
       sum(g.qty_received::BIGINT * unit_price)::DECIMAL(31, 2) AS agreed_value,
       sum(g.qty_received::BIGINT * paid_price)::DECIMAL(31, 2) AS paid_value,
       (paid_value - agreed_value)::DECIMAL(31, 2) AS variance
FROM goods g JOIN arrivals USING (receipt_id) JOIN lines l USING (order_line_id)
JOIN placed o ON o.order_id = l.order_id
WHERE g.qty_received > 0 AND paid_price > 0 AND unit_price > 0 AND received_at IS NOT NULL AND vendor_id IS NOT NULL
GROUP BY vendor_id, month_start
"""

PAYABLES_SCHEDULE = f"""
WITH {DISTINCT_FEEDS},
terms AS (
    SELECT vendor_id, if(payment_terms = 'Contado', 0,
        TRY_CAST(regexp_extract(payment_terms, '^Credito (15|30|45|60) dias$', 1) AS INTEGER)) AS days
    FROM vendor_master
),
due AS (
    SELECT vendor_id, received_on + coalesce(days, 0) AS due_on, days IS NULL AS terms_assumed,
           count(DISTINCT receipt_id) AS receipt_count, sum(qty_received::BIGINT * paid_price)::DECIMAL(31, 2) AS amount
    FROM goods JOIN arrivals USING (receipt_id) JOIN placed USING (order_id) JOIN terms USING (vendor_id)
    WHERE qty_received > 0 AND paid_price > 0 AND received_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(amount) OVER (PARTITION BY vendor_id ORDER BY due_on))::DECIMAL(31, 2) AS running_amount FROM due
"""

EXPIRING_STOCK = f"""
WITH {DISTINCT_FEEDS},
prices AS (
    SELECT lot_id, paid_price AS last_price FROM goods LEFT JOIN arrivals USING (receipt_id) WHERE paid_price > 0
    QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY received_at DESC NULLS LAST, receipt_line_id DESC) = 1
)
SELECT lot_id, sku_id, lot_no, qty, (expires_on - DATE '2026-07-01')::INTEGER AS days_left,
       days_left <= 0 AS is_expired, last_price, (qty * last_price)::DECIMAL(31, 2) AS value_at_risk
FROM stock_lots LEFT JOIN prices USING (lot_id) WHERE qty > 0 AND days_left <= 180
"""

LOT_TRACE = f"""
WITH {DISTINCT_FEEDS},
traced AS (
    SELECT sku_id, receipt_id, received_at, vendor_id, expires_on, g.qty_received,
           translate(trim(lot_no, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS lot_key,
           sum(g.qty_received) OVER (PARTITION BY sku_id, lot_key, vendor_id) AS vendor_units
    FROM goods g JOIN arrivals USING (receipt_id) JOIN lines l USING (order_line_id)
    JOIN placed o ON o.order_id = l.order_id
    WHERE g.qty_received > 0 AND sku_id IS NOT NULL AND lot_key <> ''
)
SELECT sku_id, lot_key, sum(qty_received)::BIGINT AS units, count(DISTINCT receipt_id) AS receipt_count,
       count(DISTINCT vendor_id) AS vendor_count,
       first(vendor_id ORDER BY vendor_units DESC, vendor_id) FILTER (vendor_id IS NOT NULL) AS main_vendor_id,
       min(received_at) AS first_at, max(received_at) AS last_at, count(DISTINCT expires_on) > 1 AS expiry_conflict
FROM traced GROUP BY ALL
"""

UNITS_ON_ORDER = f"""
WITH {DISTINCT_FEEDS},
ordered AS (
    FROM lines JOIN live USING (order_id) WHERE qty_ordered > 0 AND sku_id IS NOT NULL AND issued_on IS NOT NULL
),
moves AS (
    SELECT sku_id, issued_on AS moved_on, qty_ordered AS units_in, 0 AS units_out FROM ordered
    UNION ALL
    SELECT sku_id, received_on, 0, g.qty_received
    FROM goods g JOIN arrivals USING (receipt_id) JOIN ordered USING (order_line_id)
    WHERE g.qty_received > 0 AND received_on IS NOT NULL
),
days AS (
    SELECT sku_id, moved_on, sum(units_in)::BIGINT AS units_ordered, sum(units_out)::BIGINT AS units_delivered
    FROM moves GROUP BY ALL
)
SELECT *, (sum(units_ordered - units_delivered) OVER (PARTITION BY sku_id ORDER BY moved_on))::BIGINT AS balance
FROM days
"""

SPEND_ROLLUP = f"""
WITH {DISTINCT_FEEDS},
bought AS (
    SELECT *, date_trunc('month', issued_on)::DATE AS month_start
    FROM priced JOIN live USING (order_id) JOIN sku_catalog USING (sku_id) WHERE issued_on IS NOT NULL
)
SELECT (3 - grouping(month_start) - grouping(brand_id) - grouping(product_id))::INTEGER AS depth,
       month_start, brand_id, product_id, count(DISTINCT order_id) AS order_count, sum(qty_ordered)::BIGINT AS units,
       sum(line_value)::DECIMAL(31, 2) AS spend
FROM bought GROUP BY ROLLUP (month_start, brand_id, product_id) HAVING count(*) > 0
"""

SKU_ABC_CLASSES = f"""
WITH {DISTINCT_FEEDS},
skus AS (
    SELECT sku_id, sum(line_value)::DECIMAL(31, 2) AS spend
    FROM priced JOIN live USING (order_id) WHERE sku_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER by_spend AS place, sum(spend) OVER by_spend AS spent, sum(spend) OVER () AS total
    FROM skus WINDOW by_spend AS (ORDER BY spend DESC, sku_id)
)
SELECT sku_id, spend, place, spent::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN spent - spend < total * 0.8 THEN 'A'
            WHEN spent - spend < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

_DATED_PRICES = """
bought AS (
    FROM priced JOIN live USING (order_id) WHERE sku_id IS NOT NULL AND vendor_id IS NOT NULL AND issued_on IS NOT NULL
)"""

AGREED_PRICE_HISTORY = f"""
WITH {DISTINCT_FEEDS}, {_DATED_PRICES},
days AS (SELECT vendor_id, sku_id, issued_on, arg_max(unit_price, order_line_id) AS price FROM bought GROUP BY ALL),
changes AS (
    SELECT *, lag(price) OVER (PARTITION BY vendor_id, sku_id ORDER BY issued_on) AS previous
    FROM days QUALIFY price IS DISTINCT FROM previous
)
SELECT vendor_id, sku_id, issued_on AS valid_from,
       lead(issued_on) OVER (PARTITION BY vendor_id, sku_id ORDER BY issued_on) AS valid_to,
       price AS unit_price, (price - previous)::DOUBLE / previous::DOUBLE * 100 AS change_pct
FROM changes
"""

MISSED_SAVINGS = f"""
WITH {DISTINCT_FEEDS}, {_DATED_PRICES},
best AS (
    SELECT d.sku_id, d.issued_on, unit_price AS best_price, vendor_id AS best_vendor_id
    FROM (SELECT DISTINCT sku_id, issued_on FROM bought) d
    JOIN bought b ON b.sku_id = d.sku_id AND d.issued_on - b.issued_on BETWEEN 1 AND 90
    QUALIFY row_number() OVER (PARTITION BY d.sku_id, d.issued_on ORDER BY unit_price, vendor_id) = 1
)
SELECT order_line_id, sku_id, unit_price, best_price, best_vendor_id,
       ((unit_price - best_price) * qty_ordered::BIGINT)::DECIMAL(22, 2) AS excess
FROM bought JOIN best USING (sku_id, issued_on) WHERE unit_price > best_price
"""

VENDOR_SCORECARD = f"""
WITH {DISTINCT_FEEDS},
rated AS (
    FROM live
    LEFT JOIN (SELECT order_id, min(received_on) AS arrived_on FROM arrivals GROUP BY ALL) USING (order_id)
    LEFT JOIN (SELECT order_id, sum(qty_ordered) AS asked, sum(delivered) AS got FROM filled GROUP BY ALL)
    USING (order_id)
)
SELECT vendor_id, count(order_id) AS order_count, count(arrived_on) AS delivered_count,
       avg(arrived_on - issued_on) FILTER (arrived_on >= issued_on) AS mean_lead_days,
       avg((arrived_on <= expected_on)::INTEGER) AS on_time_rate, sum(got) / sum(asked) AS fill_rate
FROM vendor_master LEFT JOIN rated USING (vendor_id) GROUP BY vendor_id
"""

DUPLICATE_VENDORS = """
WITH RECURSIVE keyed AS (
    SELECT vendor_id, nullif(trim(tax_id, ' '), '') AS tax,
           nullif(regexp_replace(translate(lower(legal_name), 'áéíóúüñ', 'aeiouun'), '[^a-z0-9]', '', 'g'), '') AS name
    FROM vendor_master
),
links AS (
    SELECT a.vendor_id AS src, b.vendor_id AS dst FROM keyed a JOIN keyed b
    ON a.tax = b.tax OR a.name = b.name OR CASE
        WHEN length(a.name) >= 10 AND length(b.name) >= 10 AND abs(length(a.name) - length(b.name)) <= 1
        THEN levenshtein(a.name, b.name) = 1 END
),
joined(vendor_id, other) AS (
    SELECT vendor_id, vendor_id FROM keyed UNION SELECT vendor_id, dst FROM joined JOIN links ON src = other
)
SELECT vendor_id, min(other) AS group_id, count(*) AS group_size FROM joined GROUP BY ALL
"""

APPROX_SIMILAR_VENDORS = f"""
WITH {DISTINCT_FEEDS},
sold AS (
    SELECT DISTINCT vendor_id, sku_id FROM lines JOIN live USING (order_id)
    WHERE vendor_id IS NOT NULL AND sku_id IS NOT NULL
),
ranges AS (SELECT *, count(*) OVER (PARTITION BY vendor_id) AS size FROM sold QUALIFY size >= 5)
SELECT a.vendor_id AS vendor_a, b.vendor_id AS vendor_b, count(*) AS shared_skus,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM ranges a JOIN ranges b USING (sku_id) WHERE a.vendor_id < b.vendor_id
GROUP BY vendor_a, vendor_b, a.size, b.size HAVING similarity >= 0.5
"""

SKUS_ORDERED_TOGETHER = f"""
WITH {DISTINCT_FEEDS},
baskets AS (SELECT DISTINCT order_id, sku_id FROM lines JOIN live USING (order_id) WHERE sku_id IS NOT NULL),
items AS (SELECT *, count(*) OVER (PARTITION BY sku_id) AS support FROM baskets)
SELECT a.sku_id, b.sku_id AS with_sku_id, count(*) AS together_count, count(*) / a.support AS confidence,
       count(*) / a.support / (b.support / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM items a JOIN items b USING (order_id) WHERE a.sku_id <> b.sku_id
GROUP BY a.sku_id, b.sku_id, a.support, b.support HAVING count(*) >= 5 AND count(*) * 10 >= a.support * 3
"""
