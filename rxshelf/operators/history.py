"""Slowly changing dimension (SCD Type 2) history built from repeated snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.operators.ordered import running_max, in_order, running_min


def build_version_history(
    snapshots: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's versions of `value_cols` with [`valid_from`, `valid_to`) intervals.

    Expects at most one snapshot per key and `time_col` value; a null time sorts first. Consecutive
    snapshots with identical values form one version. The latest version has a null `valid_to`.
    """
    version = F.struct(*value_cols)
    versions = (
        in_order(snapshots.select(*keys, time_col, *value_cols), keys, [time_col])
        .before(previous=running_max(F.struct(time_col, version.alias("version"))))
        .where(~F.col("previous.version").eqNullSafe(version))
        .after(valid_to=running_min(time_col))
    )
    return versions.rows.select(
        *keys, F.col(time_col).alias("valid_from"), "valid_to", *value_cols
    )
