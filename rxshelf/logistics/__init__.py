"""Warehouse-level demand and inter-warehouse stock transfer analyses."""
