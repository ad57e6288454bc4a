"""Stock, demand and procurement analytics for a medicine distributor, on PySpark."""

__version__ = "0.1.0"
