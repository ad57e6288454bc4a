"""Ad-hoc SQL over the four store tables."""

from pyspark.sql import DataFrame

from rxshelf.schemas import Tables


def register_views(tables: Tables) -> list[str]:
    """Register each table as a temp view under its store name and return the registered names."""
    for name, df in tables.by_name().items():
        df.createOrReplaceTempView(name)
    catalog = tables.medicines.sparkSession.catalog
    return [name for name in tables.by_name() if catalog.tableExists(name)]


def run_sql(tables: Tables, sql: str, **parameters: object) -> DataFrame:
    """Run a SQL query against the tables, binding `parameters` to its `:name` markers."""
    register_views(tables)
    return tables.medicines.sparkSession.sql(sql, args=parameters)
