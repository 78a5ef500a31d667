"""The three reporting views.

Each view is defined once in SQL, so the same query backs both the DataFrame function and the catalog view.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit
from pyspark.sql.types import StructType

from routeledger.functions.units import MONEY_TYPE, money_sum
from routeledger.sources.schemas import FEED_SCHEMAS

LINE_SUBTOTAL = "qty_ordered * unit_price"

VIEWS = {
    "order_overview": """
        SELECT order_id, order_no, issued_on, expected_on, status, legal_name AS vendor_name, payment_terms,
               concat(first_name, ' ', last_name) AS created_by, total, note
        FROM {purchase_orders}
        JOIN {vendor_master} USING (vendor_id)
        JOIN {staff_users} USING (user_id)
    """,
    "order_line_details": f"""
        SELECT order_line_id, order_no, status AS order_status, product_name, brand_name,
               concat(pack_type, ' x ', pack_qty, ' ', pack_unit) AS pack_label, qty_ordered, qty_received,
               bigint(qty_ordered) - qty_received AS qty_pending, unit_price, {LINE_SUBTOTAL} AS subtotal
        FROM {{order_lines}}
        JOIN {{purchase_orders}} USING (order_id)
        JOIN {{sku_catalog}} USING (sku_id)
    """,
    "active_vendors": """
        SELECT vendor_id, tax_id, legal_name, trade_name, payment_terms, vendor.phone AS vendor_phone,
               full_name AS contact_name, job_title, mobile AS contact_mobile, contact.email AS contact_email
        FROM (SELECT * FROM {vendor_master} WHERE is_active) vendor
        LEFT JOIN (SELECT * FROM {vendor_contacts} WHERE is_primary) contact USING (vendor_id)
    """,
}

_ORDER_SUMMARY_COLUMNS = (
    *("order_id", "order_no", "vendor_name", "created_by", "total"),
    *("line_count", "units_pending", "lines_subtotal", "primary_contacts"),
)


def line_subtotal(lines: DataFrame) -> DataFrame:
    """Add each order line's `subtotal`: the ordered (not received) quantity times the unit price."""
    return lines.withColumn("subtotal", expr(LINE_SUBTOTAL))


def sku_catalog(
    skus: DataFrame, products: DataFrame, brands: DataFrame, packs: DataFrame
) -> DataFrame:
    """Denormalize separate SKU, product, brand and pack tables into the SKU catalog that the views expect."""
    denormalized = (
        skus.join(products, "product_id")
        .join(brands, "brand_id")
        .join(packs, "pack_id")
    )
    return denormalized.select(*StructType.fromDDL(FEED_SCHEMAS["sku_catalog"]).names)


def order_overview(
    orders: DataFrame, vendors: DataFrame, users: DataFrame
) -> DataFrame:
    """Return orders with their vendor and creator, including cancelled orders and inactive vendors."""
    orders = orders.dropDuplicates(["order_id"])
    return orders.sparkSession.sql(
        VIEWS["order_overview"],
        purchase_orders=orders,
        vendor_master=vendors,
        staff_users=users,
    )


def order_line_details(
    lines: DataFrame, orders: DataFrame, skus: DataFrame
) -> DataFrame:
    """Return order lines with their product, pending quantity and subtotal."""
    orders = orders.select("order_id", "order_no", "status").distinct()
    return lines.sparkSession.sql(
        VIEWS["order_line_details"],
        order_lines=lines.distinct(),
        purchase_orders=orders,
        sku_catalog=skus,
    )


def active_vendors(vendors: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return active vendors with each of their primary contacts, or with null contact columns if they have none."""
    return vendors.sparkSession.sql(
        VIEWS["active_vendors"], vendor_master=vendors, vendor_contacts=contacts
    )


def summarize_orders(
    overview: DataFrame,
    details: DataFrame,
    active_contacts: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Return each overview order with its line totals and primary contact count (null for inactive vendors)."""
    line_totals = details.groupBy("order_no").agg(
        count("*").alias("line_count"),
        F.sum("qty_pending").alias("units_pending"),
        money_sum("subtotal").alias("sum"),
    )
    contact_counts = active_contacts.groupBy("vendor_id").agg(
        count("contact_name").alias("primary_contacts")
    )
    return (
        overview.join(orders.select("order_id", "vendor_id"), "order_id")
        .join(line_totals, "order_no", "left")
        .join(contact_counts, "vendor_id", "left")
        .fillna(0, ["line_count", "units_pending"])
        .withColumn("lines_subtotal", coalesce("sum", lit(0).cast(MONEY_TYPE)))
        .select(*_ORDER_SUMMARY_COLUMNS)
    )


def register_views(
    spark: SparkSession, relations: Mapping[str, str], database: str | None = None
) -> None:
    """Create or replace the views in `database`, or as temporary `raw_<name>` views if no database is given.

    `relations` maps each table name to its SQL identifier.
    """
    for name, query in VIEWS.items():
        view = f"VIEW {database}.{name}" if database else f"TEMPORARY VIEW raw_{name}"
        spark.sql(f"CREATE OR REPLACE {view} AS {query.format_map(relations)}")
