"""From raw documents to a training mix: filter, deduplicate, decontaminate, sanitise and mix.

A corpus directory contains `documents`, `labels` and `benchmark`. Each stage consumes the previous
stage's output. All stages except the last preserve their input columns, regardless of name.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxshelf.llm.corpus import TOXICITY_FOLD, read_table
from rxshelf.llm.decontamination import drop_contaminated
from rxshelf.llm.jaccard import drop_near_duplicates
from rxshelf.llm.mixing import mix_sources
from rxshelf.llm.sanitisation import sanitise
from rxshelf.llm.toxicity import drop_toxic, train_toxicity
from rxshelf.scratch import scratch_dir
from rxshelf.session import build_session

log = logging.getLogger("rxshelf.llm.pipeline")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    Each row is classified on its full text only, and null text is treated as empty. If there are
    no labels, all rows are kept.
    """
    train_labels = read_table(spark, sf_dir, "labels").where(~TOXICITY_FOLD.holds_out())
    return drop_toxic(
        docs, train_toxicity(read_table(spark, sf_dir, "documents"), train_labels)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked at 80% Jaccard similarity over the 5-word shingles of their full text.
    Duplicate rows are kept once. Rows with null or empty text, or without an id, never match.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Each row is evaluated on its own full text, regardless of id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them, and recompute `n_chars` for masked rows.

    All rows are kept, including duplicates. Null texts and texts without PII are unchanged.
    """
    sanitised = sanitise(docs.select("text", F.struct("*").alias("row")))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return sanitised.select(row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance sources at the input's token count, adding `epoch` and `position`.

    Null and empty texts are never sampled, a null source counts as its own source, and duplicate
    rows are sampled together.
    """
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. An empty table produces an empty mix.

    Each stage's output is written as Parquet to the shared scratch directory and read back, so
    losing an executor recomputes at most one stage's tasks.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage_output = stage(spark, docs, sf_dir)
        stage_output.write.parquet(f"{checkpoint_dir}/{name}", compression="zstd")
        docs = spark.read.schema(stage_output.schema).parquet(
            f"{checkpoint_dir}/{name}"
        )
        log.info("%s left %d documents", name, docs.count())
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    arguments = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
