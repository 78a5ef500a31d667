"""Constraints, loading and reporting for vendors, orders, receipts and stock lots.

The operators accept raw feeds and deduplicate resent rows.
"""
