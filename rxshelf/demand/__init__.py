"""Demand analytics: fast movers, spikes, seasonality, trends and revenue."""
