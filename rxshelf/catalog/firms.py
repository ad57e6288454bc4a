"""Entity resolution for manufacturer and supplier names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxshelf.operators.components import connected_components
from rxshelf.operators.joins import lookup_join
from rxshelf.operators.typos import TYPO_KEY_COLUMNS, with_typo_keys
from rxshelf.scratch import materialize

# Maps words in company names to their equivalent abbreviations.
COMPANY_ABBREVIATIONS = {
    "and": "&",
    "company": "co",
    "corporation": "corp",
    "incorporated": "inc",
    "laboratories": "labs",
    "limited": "ltd",
    "private": "pvt",
}


def manufacturer_name_resolution(medicines: DataFrame) -> DataFrame:
    """Apply `resolve_names` to manufacturers, counting `medicines` per name variant."""
    return resolve_names(medicines, "manufacturer_name").withColumnRenamed(
        "uses", "medicines"
    )


def supplier_name_resolution(suppliers: DataFrame) -> DataFrame:
    """Apply `resolve_names` to suppliers, counting `offers` per name variant."""
    return resolve_names(suppliers, "supplier_name").withColumnRenamed("uses", "offers")


def with_canonical_names(df: DataFrame, column: str) -> DataFrame:
    """Replace company names in `column` with their canonical form, so reports can group by it."""
    name_mapping = resolve_names(df, column).select(column, "canonical_name")
    joined = lookup_join(df, name_mapping, column, "left")
    return joined.withColumn(column, F.col("canonical_name")).drop("canonical_name")


def resolve_names(
    df: DataFrame, column: str, min_frequency_ratio: float = 2, min_length: int = 8
) -> DataFrame:
    """Return each company name variant in `column` with its `uses` count and `canonical_name`.

    Variants that differ only in case, spacing, punctuation or a company abbreviation normalize to
    the same name. A name at edit distance 1 from another is treated as its typo only if the other
    is at least `min_frequency_ratio` times as frequent, which avoids merging two established
    companies with similar names. Names under `min_length` characters, or with different digits,
    are never treated as typos. The canonical name is the most frequent variant; `match_kind` is
    canonical, formatting or typo.
    """
    variants = materialize(
        df.dropna(subset=column)
        .groupBy(column)
        .agg(F.count("*").alias("uses"))
        .withColumn("plain", _normalize_company_name(F.col(column)))
    )
    names = variants.groupBy("plain").agg(
        F.sum("uses").alias("uses"),
        F.min(F.struct(-F.col("uses"), column))[column].alias("spelling"),
    )
    components = connected_components(
        _find_likely_typos(names, min_frequency_ratio, min_length)
    )
    names = names.join(components.toDF("plain", "firm"), "plain", "left")
    names = names.withColumn("firm", F.coalesce("firm", "plain"))
    canonical_names = names.groupBy("firm").agg(
        F.min(F.struct(-F.col("uses"), "plain", "spelling")).alias("leader")
    )
    name_mapping = lookup_join(names, canonical_names, "firm").select("plain", "leader")
    match_kind = (
        F.when(F.col(column) == F.col("leader.spelling"), "canonical")
        .when(F.col("plain") == F.col("leader.plain"), "formatting")
        .otherwise("typo")
    )
    return lookup_join(variants, name_mapping, "plain").select(
        column,
        F.col("leader.spelling").alias("canonical_name"),
        match_kind.alias("match_kind"),
        "uses",
    )


def _normalize_company_name(name: Column) -> Column:
    normalized = F.lower(name)
    for word, abbreviation in COMPANY_ABBREVIATIONS.items():
        normalized = F.regexp_replace(normalized, rf"\b{word}\b", abbreviation)
    return F.regexp_replace(normalized, r"[^\p{L}\p{M}\p{N}&]+", "")


def _find_likely_typos(
    names: DataFrame, min_frequency_ratio: float, min_length: int
) -> DataFrame:
    """Return at most one edge per name, to the most frequent name within edit distance 1.

    The target name must be at least `min_frequency_ratio` times as frequent.
    """
    candidates = names.where(F.length("plain") >= min_length).withColumn(
        "digits", F.regexp_replace("plain", r"\P{N}+", "")
    )
    frequency_key = F.struct("uses", "plain")
    return (
        with_typo_keys(candidates, "plain", "digits")
        .withColumn(
            "source", F.max(frequency_key).over(Window.partitionBy(*TYPO_KEY_COLUMNS))
        )
        .where(F.col("source.uses") >= F.col("uses") * min_frequency_ratio)
        .groupBy("plain")
        .agg(F.max("source")["plain"].alias("source"))
    )
