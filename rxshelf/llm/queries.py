"""Queries that run the text operators on a corpus folder with default parameters and flat output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxshelf.llm.corpus import LANGUAGE_FOLD, SCORING_FOLD, TOXICITY_FOLD, read_table
from rxshelf.llm.decontamination import find_contamination
from rxshelf.llm.identifiers import KINDS
from rxshelf.llm.jaccard import find_similar_groups
from rxshelf.llm.language import train_language_prototypes
from rxshelf.llm.mixing import plan_mixture
from rxshelf.llm.quality import assess_quality
from rxshelf.llm.sanitisation import sanitise
from rxshelf.llm.scoring import score_documents, train_language_model
from rxshelf.llm.toxicity import train_toxicity


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a corpus-sized mixture with source entropy halfway between original and uniform."""
    mixture = plan_mixture(read_table(spark, folder, "documents"))
    return mixture.draws.withColumn("exponent", F.lit(mixture.exponent))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 over 4-word shingles."""
    return find_similar_groups(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's identifier and revealing-term spans and its sanitised text's digest."""
    sanitised = sanitise(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return sanitised.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        _digest(format_spans(filter_spans(*KINDS))).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_term"),
        F.sha2("text", 256).alias("sanitised_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, training on four fifths of the labels."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~TOXICITY_FOLD.holds_out())
    score = train_toxicity(documents, labels).score().alias("score")
    scored = documents.select("doc_id", TOXICITY_FOLD.holds_out(), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = LANGUAGE_FOLD.holds_out()
    prediction = (
        train_language_prototypes(documents.where(~held_out))
        .identify()
        .alias("nearest")
    )
    return documents.select("doc_id", held_out, prediction).select(
        "doc_id", "held_out", "nearest.*"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and quality flags for its language and source."""
    return assess_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability, training on six sevenths of the documents."""
    documents = read_table(spark, folder, "documents")
    model = train_language_model(documents.where(~SCORING_FOLD.holds_out()))
    return score_documents(documents, model).select(
        "doc_id",
        SCORING_FOLD.holds_out(),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)
