"""Procurement: replenishment, order quantities and supplier selection."""
