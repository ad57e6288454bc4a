"""Inventory analytics: shortages, valuation, expiry and transfers between warehouses."""
