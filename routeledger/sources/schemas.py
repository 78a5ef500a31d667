"""Declared schemas of the input feeds."""

FEED_SCHEMAS = {
    "route_stops": "route_id bigint, stop_id int, area_id bigint, name string, lat double, lng double, dms string",
    "road_edges": (
        "area_id bigint, src bigint, dst bigint, edge_key int, src_lat double, src_lng double, "
        "dst_lat double, dst_lng double, length_m double, highway string, maxspeed_kph double"
    ),
    "route_candidates": "route_id bigint, generation int, cand_id int, visits array<int>",
    "vendor_master": (
        "vendor_id bigint, tax_id string, legal_name string, trade_name string, address string, phone string, "
        "email string, website string, payment_terms string, is_active boolean, registered_on string"
    ),
    "vendor_contacts": (
        "contact_id bigint, vendor_id bigint, full_name string, job_title string, phone string, mobile string, "
        "email string, is_primary boolean"
    ),
    "purchase_orders": (
        "order_id bigint, order_no string, issued_on date, expected_on date, status string, note string, "
        "subtotal decimal(14,2), tax decimal(14,2), total decimal(14,2), vendor_id bigint, user_id bigint"
    ),
    "order_lines": (
        "order_line_id bigint, order_id bigint, sku_id bigint, qty_ordered int, qty_received int, "
        "unit_price decimal(10,2)"
    ),
    "receipts": (
        "receipt_id bigint, order_id bigint, receipt_no string, received_at timestamp_ntz, invoice_no string, "
        "note string, status string, user_id bigint"
    ),
    "receipt_lines": (
        "receipt_line_id bigint, receipt_id bigint, order_line_id bigint, qty_received int, "
        "paid_price decimal(10,2), lot_no string, expires_on date, made_on date, lot_id bigint"
    ),
    "sku_catalog": (
        "sku_id bigint, product_id bigint, product_name string, brand_id bigint, brand_name string, "
        "pack_type string, pack_qty int, pack_unit string"
    ),
    "stock_lots": "lot_id bigint, sku_id bigint, lot_no string, expires_on date, made_on date, qty bigint",
    "staff_users": "user_id bigint, first_name string, last_name string",
}

# Feeds that may contain duplicate rows due to redelivery. In all other feeds, the first column is a unique key.
RESENT_FEEDS = (
    "route_stops",
    "road_edges",
    "route_candidates",
    "purchase_orders",
    "order_lines",
    "receipts",
    "receipt_lines",
)
