"""Deterministic sampling and synthetic inventory, sales and offers for testing with a catalog."""
