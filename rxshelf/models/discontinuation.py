"""Discontinuation risk scoring for medicines."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.clock import today
from rxshelf.functions.text import ingredient_of, squash
from rxshelf.models.additive import LOGISTIC, data_split, fit_and_predict, is_test_row

# Inactivity is bucketed on a log2 scale of expected sales missed, capped at this level.
_MAX_INACTIVITY_LEVEL = 3


def discontinuation_risk_model(
    medicines: DataFrame, sales: DataFrame, as_of: datetime, penalty: float = 2.0
) -> DataFrame:
    """Return a `risk_score` from 0 to 1 and a `data_split` (train or test) for every medicine.

    Fits a logistic model on manufacturer, main ingredient, a missing-price flag and the number of
    sales expected since the last one at the medicine's usual rate. Only labels from the train split
    are used; if there are none, every score is 0.5.
    """
    sales_rate = F.count("*") / (
        F.datediff(F.max("sale_date"), F.min("sale_date")) + 30
    )
    inactive_days = F.greatest(
        F.datediff(F.lit(today(as_of)), F.max("sale_date")), F.lit(0)
    )
    inactivity_level = F.least(
        F.floor(F.log2(1 + sales_rate * inactive_days)), F.lit(_MAX_INACTIVITY_LEVEL)
    )
    inactivity = sales.groupBy("medicine_id").agg(inactivity_level.alias("silence"))
    scored = fit_and_predict(
        medicines.join(inactivity, "medicine_id", "left"),
        keep=["medicine_id", data_split().alias("data_split"), "is_discontinued"],
        target=F.when(~is_test_row(), F.col("is_discontinued").cast("double")),
        factors=[
            squash("manufacturer_name"),
            ingredient_of("short_composition1"),
            F.struct(F.coalesce("silence", F.lit(-1)), F.isnull("price_inr")),
        ],
        family=LOGISTIC,
        penalty=penalty,
    )
    return scored.withColumnRenamed("prediction", "risk_score").fillna(
        {"risk_score": 0.5}
    )
