"""Ridge-penalized additive models over categorical factors, fitted by backfitting.

The cardinality of factors such as manufacturer grows with the catalog. A coefficient vector would
have to fit on one machine, so each level's effect is computed by aggregation and joined back.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf.functions.amounts import zero_if_null
from rxshelf.operators.joins import CELL_BYTES, broadcast_if_fits, lookup_join
from rxshelf.scratch import materialize


class Family(NamedTuple):
    """A GLM family: inverse link (`mean_of`), link (`score_of`) and variance function.

    `max_step` caps the size of each effect update, since a full Newton step could overshoot.
    """

    mean_of: Callable[[Column], Column]
    score_of: Callable[[Column], Column]
    variance_at: Callable[[Column], Column]
    max_step: float


LINEAR = Family(
    mean_of=lambda score: score,
    score_of=lambda mean: mean,
    variance_at=lambda mean: F.lit(1.0),
    max_step=math.inf,
)
LOGISTIC = Family(
    mean_of=lambda score: 1 / (1 + F.exp(-score)),
    score_of=lambda mean: F.log((mean + 1e-6) / (1 - mean + 1e-6)),
    variance_at=lambda mean: mean * (1 - mean),
    max_step=2.0,
)


def is_test_row() -> Column:
    """Flag the 20% of medicines held out from training and scored for model evaluation."""
    return F.col("medicine_id") % 5 == 0


def data_split() -> Column:
    """Label holdout rows as `test` and all other rows as `train`."""
    return F.when(is_test_row(), "test").otherwise("train")


def fit_and_predict(
    df: DataFrame,
    keep: list[Column | str],
    target: Column,
    factors: list[Column],
    family: Family,
    penalty: float,
    sweeps: int = 2,
) -> DataFrame:
    """Fit on rows with a non-null `target`; return `keep` columns and `prediction` for all rows.

    Levels unseen in training have zero effect, and `penalty` shrinks the effects of rare levels
    towards zero. Predictions are null if the training set is empty.
    """
    level_cols = [f"_level{i}" for i in range(len(factors))]
    hashed_factors = [
        F.xxhash64(factor).alias(level) for factor, level in zip(factors, level_cols)
    ]
    # Rebalance partitions up front because the data is scanned many times.
    encoded_df = materialize(
        df.select(*keep, target.alias("_target"), *hashed_factors).hint("rebalance")
    )
    train_df = encoded_df.dropna(subset="_target")
    intercept, *level_counts = train_df.agg(
        family.score_of(F.avg("_target")), *map(F.count_distinct, level_cols)
    ).first()
    effects: dict[str, DataFrame] = {}

    def add_predictions(input_df: DataFrame) -> DataFrame:
        score = F.lit(intercept).cast("double")
        for level, effect_df in effects.items():
            input_df = lookup_join(input_df, effect_df, level, "left")
            score += zero_if_null(_effect_column_name(level))
        return input_df.withColumn("prediction", family.mean_of(score))

    gradient = F.sum(F.col("_target") - F.col("prediction"))
    hessian = F.sum(family.variance_at(F.col("prediction"))) + penalty
    for level, level_count in [*zip(level_cols, level_counts)] * sweeps:
        # One Newton step on this factor's effects, with the others held fixed.
        effect = F.max(_effect_column_name(level)) if level in effects else F.lit(0.0)
        step = (gradient - effect * penalty) / hessian
        step = F.greatest(
            F.least(step, F.lit(family.max_step)), F.lit(-family.max_step)
        )
        updated_effect_df = (
            add_predictions(train_df)
            .groupBy(level)
            .agg((effect + step).alias(_effect_column_name(level)))
        )
        effects[level] = broadcast_if_fits(
            materialize(updated_effect_df), level_count * 2 * CELL_BYTES
        )
    return add_predictions(encoded_df).drop(
        "_target", *level_cols, *map(_effect_column_name, level_cols)
    )


def _effect_column_name(level: str) -> str:
    return f"{level}_effect"
