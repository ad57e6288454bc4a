"""A store of named Parquet tables with atomic multi-table commits.

Plain Parquet cannot overwrite a table that is being read, or update two tables atomically. Every
write therefore goes to a new directory, and a numbered JSON manifest lists each table's
directories. Publishing the next manifest is the commit, so a job that fails before then has no
visible effect. Data is never deleted or modified in place. The store supports a single writer; if
two transactions overlap, the later commit fails.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from rxshelf.schemas import STORE_SCHEMAS, Tables
from rxshelf.sources import files

_log = logging.getLogger(__name__)

# Partition column for partitioned writes. It appears in directory names, not in the data files.
PARTITION_COLUMN = "part"


class Snapshot:
    """The state of the store as of one commit.

    `marks` holds job progress metadata, such as the last batch processed by a stream.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self.marks: dict = manifest["marks"]
        self._tables: dict[str, dict] = manifest["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        """The sorted names of all tables."""
        return sorted(self._tables)

    def require(self, *names: str) -> None:
        """Raise FileNotFoundError if any of the given tables is missing."""
        missing = [name for name in names if name not in self]
        if missing:
            raise FileNotFoundError(
                f"the store at {self.root} has no table {', '.join(missing)}"
            )

    def schema(self, name: str) -> StructType:
        """Return a table's declared schema."""
        self.require(name)
        return StructType.fromJson(self._tables[name]["schema"])

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet data."""
        self.require(name)
        return list(self._tables[name]["paths"])

    def parts(self, name: str) -> list[str]:
        """Return the partition value of each directory in a partitioned table."""
        return list(map(_parse_partition_value, self.paths(name)))

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table or selected `partitions`, including columns added by schema evolution."""
        paths = [
            path
            for path in self.paths(name)
            if partitions is None or _parse_partition_value(path) in partitions
        ]
        return self._scan(name, paths)

    def read_newest_first(self, name: str) -> Iterator[DataFrame]:
        """Yield a DataFrame for the table's latest write, then one for any earlier writes."""
        paths = self.paths(name)
        yield self._scan(name, paths[-1:])
        if earlier_paths := paths[:-1]:
            yield self._scan(name, earlier_paths)

    def tables(self) -> Tables:
        """Read the four core tables, selecting only their core schema columns."""
        return Tables(
            *(
                self.read(name).select(schema.names)
                for name, schema in STORE_SCHEMAS.items()
            )
        )

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        schema = self.schema(name)
        if paths:
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        # Return a provably empty relation so the optimizer can eliminate joins against it.
        null_exprs = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
        ]
        return self.spark.range(0).selectExpr(null_exprs).limit(0)


class Transaction(Snapshot):
    """A set of changes committed atomically. Reads see the transaction's own writes.

    Different tables may be written from different threads.
    """

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing table with that name."""
        self._tables[name] = {"schema": schema.jsonValue(), "paths": []}

    def adopt(self, name: str, schema: StructType, path: str) -> None:
        """Create a table from existing Parquet data.

        A single file or unpartitioned directory is referenced in place rather than copied. The
        store never modifies it, and its owner must not modify it afterwards either.
        """
        self.create(name, schema)
        path = files.qualify_path(self.spark, path)
        if files.glob_paths(self.spark, f"{path}/*=*"):
            self.append(name, self.spark.read.schema(schema).parquet(path))
        else:
            self._tables[name]["paths"].append(path)

    def drop(self, name: str) -> None:
        """Drop a table if it exists."""
        self._tables.pop(name, None)

    def ensure(self, name: str, schema: StructType) -> None:
        """Create the table if it does not exist, or add any missing columns as nullable."""
        if name not in self:
            self.create(name, schema)
        table_schema = self.schema(name)
        missing_fields = [
            field for field in schema if field.name not in table_schema.names
        ]
        new_fields = [
            StructField(field.name, field.dataType) for field in missing_fields
        ]
        self._tables[name]["schema"] = StructType(
            table_schema.fields + new_fields
        ).jsonValue()

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return only those rows, read back from storage."""
        self.ensure(name, rows.schema)
        table_dtypes = {
            field.name: field.dataType.simpleString() for field in self.schema(name)
        }
        mismatched_cols = [
            column for column, dtype in rows.dtypes if dtype != table_dtypes[column]
        ]
        if mismatched_cols:
            raise TypeError(
                f"table {name} has other types for {', '.join(mismatched_cols)}"
            )
        data_dir = self._new_folder(name)
        rows.write.parquet(data_dir)
        self._tables[name]["paths"].append(data_dir)
        return self._scan(name, [data_dir])

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows`, which may be derived from the table itself."""
        self.ensure(name, rows.schema)
        self._tables[name]["paths"] = []
        return self.append(name, rows)

    def write_parts(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: Column,
        overwrite_partitions: Collection[str] = (),
    ) -> None:
        """Append rows partitioned by `partition_expr`, replacing the `overwrite_partitions`."""
        output_df = rows.select(
            *self.schema(name).names,
            partition_expr.cast("string").alias(PARTITION_COLUMN),
        )
        new_paths = self._write_partitioned(
            name, output_df.hint("rebalance", PARTITION_COLUMN)
        )
        retained_paths = [
            path
            for path in self.paths(name)
            if _parse_partition_value(path) not in overwrite_partitions
        ]
        self._tables[name]["paths"] = retained_paths + new_paths

    def replace_several(
        self, schemas: Mapping[str, StructType], rows: DataFrame
    ) -> None:
        """Overwrite several tables in one pass. `PARTITION_COLUMN` names each row's table."""
        new_paths = self._write_partitioned(next(iter(schemas)), rows)
        for name, schema in schemas.items():
            self.create(name, schema)
            self._tables[name]["paths"] = [
                path for path in new_paths if _parse_partition_value(path) == name
            ]

    def _write_partitioned(self, name: str, rows: DataFrame) -> list[str]:
        data_dir = self._new_folder(name)
        rows.write.partitionBy(PARTITION_COLUMN).parquet(data_dir)
        return files.glob_paths(self.spark, f"{data_dir}/{PARTITION_COLUMN}=*")

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"


class Store:
    """A handle to the store at `root`. The store is created by its first commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot as of commit `version` (default: latest), isolated from later ones."""
        manifest = self._manifest(self.commits() if version is None else version)
        return Snapshot(self.spark, self.root, manifest)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    def tables(self) -> Tables:
        """Read the four core tables as of the latest commit."""
        return self.snapshot().tables()

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits when the block exits, or is discarded if it raises."""
        base_version = self.commits()
        manifest = self._manifest(base_version)
        original_json = json.dumps(manifest)
        yield Transaction(self.spark, self.root, manifest)
        if (updated_json := json.dumps(manifest)) != original_json:
            files.publish_text(
                self.spark, self._manifest_path(base_version + 1), updated_json
            )
            _log.info("made commit %d of the store at %s", base_version + 1, self.root)

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest commit, for a retention job to delete.

        Open transactions and readers of older snapshots, such as streams, may still be using them.
        """
        snapshot = self.snapshot()
        paths = [path for name in snapshot.names for path in snapshot.paths(name)]
        referenced_dirs = {path.rsplit(f"/{PARTITION_COLUMN}=", 1)[0] for path in paths}
        all_dirs = files.glob_paths(self.spark, f"{self.root}/*/{'[0-9a-f]' * 32}")
        return sorted(set(all_dirs) - referenced_dirs)

    def commits(self) -> int:
        """Return the commit count, using binary search because streams produce many commits."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_uncommitted
        )

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "marks": {}}
        return json.loads(files.read_text(self.spark, self._manifest_path(version)))

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"


def _parse_partition_value(path: str) -> str:
    return path.rpartition(f"/{PARTITION_COLUMN}=")[2]
