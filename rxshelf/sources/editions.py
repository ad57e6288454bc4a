"""Versioned multi-file exports. A rerun supersedes earlier versions without deleting them.

Each run writes the next `edition-<n>` subdirectory of the export and commits it by adding a schema
file. The highest committed version is current, so readers never see a partial write and a failed
rerun leaves the previous version current.
"""

import json
import logging
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rxshelf.sources import files

_log = logging.getLogger(__name__)

_SCHEMA_FILE = "_schema.json"


@contextmanager
def new_edition(spark: SparkSession, folder: str, schema: StructType) -> Iterator[str]:
    """Yield the output path for the export's next version and commit it if the block succeeds."""
    existing_paths = files.glob_paths(spark, f"{folder}/edition-*")
    next_version = 1 + max(
        (int(path.rpartition("-")[2]) for path in existing_paths), default=0
    )
    path = f"{folder}/edition-{next_version:06d}"
    yield path
    files.publish_text(spark, f"{path}/{_SCHEMA_FILE}", schema.json())
    _log.info("exported %s", path)


def get_current_version(spark: SparkSession, folder: str) -> tuple[str, StructType]:
    """Return the latest committed version's path and schema, or raise FileNotFoundError."""
    schema_paths = files.glob_paths(spark, f"{folder}/edition-*/{_SCHEMA_FILE}")
    if not schema_paths:
        raise FileNotFoundError(f"nothing has been exported to {folder}")
    latest_schema_path = max(schema_paths)
    schema = StructType.fromJson(json.loads(files.read_text(spark, latest_schema_path)))
    return posixpath.dirname(latest_schema_path), schema
