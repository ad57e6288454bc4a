"""Assign surrogate keys to new core table rows. Ids are never reused, even after a delete."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.operators.ordered import assign_ids
from rxshelf.schemas import get_primary_key
from rxshelf.sources.store import Transaction


def record_max_id(tx: Transaction, name: str) -> None:
    """Record a table's maximum id as a high-water mark. Call this before deleting rows.

    The newest rows usually hold the maximum, so they are read first. Scans of older rows can then
    use Parquet statistics to skip data at or below the high-water mark.
    """
    for rows in tx.read_newest_first(name):
        tx.marks[_max_id_marker_key(name)] = _get_max_id(tx, name, rows)


def with_new_ids(
    tx: Transaction,
    name: str,
    rows: DataFrame,
    sort_cols: Sequence[str],
    beside: DataFrame | None = None,
) -> DataFrame:
    """Assign ids in `sort_cols` order, above any id the table has ever held or `beside` holds."""
    key = get_primary_key(name)
    existing_ids = tx.read(name).select(key)
    used_ids = (
        existing_ids if beside is None else existing_ids.union(beside.select(key))
    )
    return assign_ids(
        rows.drop(key), key, sort_cols, start=_get_max_id(tx, name, used_ids) + 1
    )


def _get_max_id(tx: Transaction, name: str, rows: DataFrame) -> int:
    key = F.col(get_primary_key(name))
    high_water_mark = tx.marks.get(_max_id_marker_key(name), 0)
    return (
        rows.where(key > high_water_mark).agg(F.max(key)).first()[0] or high_water_mark
    )


def _max_id_marker_key(name: str) -> str:
    return f"highest_id_of_{name}"
