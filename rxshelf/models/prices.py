"""List price estimation from a medicine's text attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.functions.amounts import is_finite, sum_if
from rxshelf.functions.money import value_of
from rxshelf.functions.text import ingredient_of, squash
from rxshelf.models.additive import LINEAR, data_split, fit_and_predict


def missing_price_model(medicines: DataFrame, penalty: float = 0.5) -> DataFrame:
    """Return `estimated_price_inr` and `data_split` (train, test or unpriced) for every medicine.

    Fits a log-linear model on pack size, main ingredient, manufacturer and strength. Only prices
    from the train split are used for fitting.
    """
    price = F.col("price_inr")
    split = F.when(price > 0, data_split()).otherwise("unpriced")
    dose = F.regexp_extract(squash("short_composition1"), r"(?s)\((.*)", 1)
    predictions = fit_and_predict(
        medicines,
        keep=["medicine_id", split.alias("data_split"), price],
        target=F.when((split == "train") & is_finite(price), F.log(price)),
        factors=[
            squash("pack_size_label"),
            ingredient_of("short_composition1"),
            squash("manufacturer_name"),
            F.struct(dose, ingredient_of("short_composition2").isNull()),
        ],
        family=LINEAR,
        penalty=penalty,
        sweeps=3,
    )
    return predictions.withColumn("estimated_price_inr", F.exp("prediction")).drop(
        "prediction"
    )


def estimated_stock_value(inventory: DataFrame, medicines: DataFrame) -> DataFrame:
    """Return each warehouse's stock value at list prices, using estimates for unpriced stock."""
    is_unpriced = F.col("data_split") == "unpriced"
    units = F.col("stock_quantity")
    listed_value = value_of(units, "price_inr").where(~is_unpriced).total()
    estimated_value = value_of(units, "estimated_price_inr").where(is_unpriced).total()
    return (
        inventory.join(missing_price_model(medicines), "medicine_id")
        .groupBy("warehouse_location")
        .agg(
            listed_value.rupees().alias("listed_value_inr"),
            sum_if(is_unpriced, units).alias("unpriced_units"),
            estimated_value.rupees().alias("estimated_value_inr"),
            (listed_value + estimated_value).rupees().alias("total_value_inr"),
        )
    )
