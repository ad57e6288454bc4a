"""Parse the catalog's free-text compositions into ingredients and doses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.functions.text import ingredient_of, squash

# Base-10 exponent converting each mass unit to mg. Micro may be the micro sign or Greek mu.
_MILLIGRAM_EXPONENTS = {"g": 3, "gm": 3, "mg": 0, "mcg": -3, "µg": -3, "μg": -3}

_FIRST_PARENTHESES = r"\A[^(]*+\(([^)]*+)\)"
_MASS = rf"\A([0-9]++(?:\.[0-9]++)?)({'|'.join(_MILLIGRAM_EXPONENTS)})\z"


def medicine_ingredients(medicines: DataFrame) -> DataFrame:
    """Return one row per medicine and composition `slot` (1 or 2) that has an `ingredient`.

    `dose_text` is the text in the first parentheses, lowercased with spaces removed. It is null if
    they are missing, unclosed, empty or contain only NA. `dose_mg` is null unless `dose_text` is
    just a number and a mass unit.
    """
    compositions = F.posexplode(F.array("short_composition1", "short_composition2"))
    dose_text = squash(F.regexp_extract("composition", _FIRST_PARENTHESES, 1))
    number, unit = (F.regexp_extract("dose_text", _MASS, group) for group in (1, 2))
    exponents = F.map_from_arrays(
        F.lit([*_MILLIGRAM_EXPONENTS]), F.lit([*_MILLIGRAM_EXPONENTS.values()])
    )
    # Parsing "1.1e3" gives exactly 1100, whereas multiplying by 1000 risks floating-point error.
    milligrams = F.concat(
        number, F.lit("e"), F.try_element_at(exponents, unit)
    ).try_cast("double")
    return (
        medicines.select("medicine_id", compositions.alias("place", "composition"))
        .select(
            "medicine_id",
            (F.col("place") + 1).cast("long").alias("slot"),
            ingredient_of("composition").alias("ingredient"),
            F.when(~dose_text.isin("", "na"), dose_text).alias("dose_text"),
        )
        .dropna(subset="ingredient")
        .withColumn("dose_mg", milligrams)
    )
