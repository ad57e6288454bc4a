"""Data quality: constraints that Parquet does not enforce, and audits for issues they miss."""
