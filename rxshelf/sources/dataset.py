"""Input datasets with one Parquet file or directory per table, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from rxshelf.schemas import INPUT_SCHEMAS, STORE_SCHEMAS, Tables
from rxshelf.scratch import scratch_dir
from rxshelf.sources import files
from rxshelf.sources.store import Store

_SCHEMAS = STORE_SCHEMAS | INPUT_SCHEMAS


class Dataset:
    """Reader for the tables in an input directory. Only the requested tables need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return a table's path, or raise FileNotFoundError if it is missing."""
        return files.require(
            self.spark, f"{self.folder}/{name}.parquet", f"table {name}"
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a feed as a file stream with its declared schema."""
        self.path(name)
        reader = self.spark.readStream.schema(_SCHEMAS[name])
        # File streams need a directory or glob; the braces make a single file a valid glob too.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    @property
    def medicines(self) -> DataFrame:
        """The medicine catalog."""
        return self.read("medicines")

    @property
    def inventory(self) -> DataFrame:
        """Stock per medicine and warehouse."""
        return self.read("inventory")

    @property
    def sales(self) -> DataFrame:
        """Sales transactions."""
        return self.read("sales_transactions")

    @property
    def suppliers(self) -> DataFrame:
        """Supplier offers."""
        return self.read("suppliers")

    def tables(self) -> Tables:
        """Read all four store tables."""
        return Tables(*map(self.read, STORE_SCHEMAS))

    def working_copy(self, *names: str) -> Store:
        """Create a store in the shared scratch space, initialized with the given tables.

        Jobs can modify it freely: the input directory is never written to.
        """
        store = Store(self.spark, scratch_dir(self.spark, "store"))
        with store.transaction() as tx:
            for name in names:
                tx.adopt(name, _SCHEMAS[name], self.path(name))
        return store
