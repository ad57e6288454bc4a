"""A toxicity classifier over character n-grams with naive Bayes scaling (Wang and Manning, 2012).

A feature is 0 if its n-gram is absent from the text, and otherwise the n-gram's log-count ratio:
how much more likely it is in toxic texts than in clean ones. Logistic regression then needs only a
small weight for a discriminative n-gram, so regularization mainly affects the uninformative ones.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxshelf.functions import ColumnOrName
from rxshelf.llm.arrays import to_list_array, to_struct_array, distinct, row_sums
from rxshelf.llm.texts import code_points, map_partitions, per_text, to_valid_text
from rxshelf.operators.joins import materialize_and_broadcast_if_small, lookup_join
from rxshelf.scratch import scratch_dir

_HASH_BITS = 22
_BUCKETS = 2**_HASH_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)

# Leading bucket bits that index the prefilter, which rejects most n-grams and fits the CPU cache.
_PREFILTER_BITS = 18

# Whitespace and sentence punctuation end a word. Other symbols may be substitutes for letters.
_IS_WORD_CHAR = np.array(
    [chr(code) not in string.whitespace + '.,;:?!"()' for code in range(129)]
)

# Pseudo-counts added to every n-gram, split by class prior, so rare n-grams shrink toward ratio 0.
_SMOOTHING_TEXTS = 10

# G-test critical value for p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.14

_TEXTS_PER_TRAINING_TASK = 20_000


@dataclass(frozen=True)
class NgramFeatures:
    """The sorted hash `buckets` of the selected n-grams and their log-count `ratios`."""

    sizes: Sequence[int]
    buckets: np.ndarray
    ratios: np.ndarray

    def held_by(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the features present in each text, with row offsets."""
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[self.buckets >> (_HASH_BITS - _PREFILTER_BITS)] = True
        rows, buckets = _extract_hashed_ngrams(texts, self.sizes, prefilter)
        indices = pc.index_in(buckets, pa.array(self.buckets))
        offsets = np.searchsorted(
            rows[np.asarray(indices.is_valid())], np.arange(len(texts) + 1)
        )
        return indices.drop_null().to_numpy(), offsets

    def as_vectors(self, texts: pa.Array) -> pa.Array:
        """Return the scaled features in Spark ML's sparse vector layout."""
        indices, offsets = self.held_by(texts)
        return to_struct_array(
            type=np.zeros(len(texts), np.int8),
            size=np.full(len(texts), len(self.buckets), np.int32),
            indices=to_list_array(indices, offsets),
            values=to_list_array(self.ratios[indices], offsets),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over scaled n-gram features."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return each full text's toxicity probability. Null and empty texts use the intercept."""
        return per_text(self._probabilities, "double", text)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        indices, offsets = self.features.held_by(texts)
        margins = row_sums(
            self.weights[indices] * self.features.ratios[indices], offsets
        )
        return pa.array(np.exp(-np.logaddexp(0, -margins - self.intercept)))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    ngram_sizes: Sequence[int] = (3, 4, 5, 6, 7, 8),
    max_features: int = 2**14,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on all documents (`doc_id`, `text`) that appear in `labels` (`doc_id`, `toxic` 0 or 1).

    N-grams are taken from within a word and its two boundaries, then lowercased and hashed. Of
    those that differ significantly between the classes, the top `max_features` are kept. `penalty`
    is the elastic net regularization strength relative to the summed loss.

    Duplicate texts count once, as toxic if any copy is labelled toxic. Rows with a null id or label
    are dropped, a null text is treated as empty, and other columns are ignored. If a class is
    missing or no n-gram is significant, every text scores the toxic fraction of the examples,
    smoothed with one extra clean example. With no examples, that score is 0.
    """
    if min(ngram_sizes) < 3:
        raise ValueError("an n-gram has at least three characters")
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    texts = documents.select("doc_id", to_valid_text()).withColumn(
        "text_hash", F.xxhash64("text")
    )
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = lookup_join(
        texts.groupBy("doc_id", "text_hash").count(), doc_labels, "doc_id"
    )
    deduped = labelled.groupBy("text_hash").agg(
        F.min(F.struct("doc_id", "count")).alias("first"), F.max("toxic").alias("toxic")
    )
    # Rows with the same id and text are indistinguishable, so they split a total weight of 1.
    weight = (1 / F.col("first.count")).alias("weight")
    selected = materialize_and_broadcast_if_small(
        deduped.select("first.doc_id", "text_hash", "toxic", weight)
    )
    n_texts, n_toxic = selected.agg(F.count("*"), F.count_if("toxic")).first()
    examples = lookup_join(texts, selected, ["doc_id", "text_hash"]).select(
        "text", "toxic", "weight"
    )

    features = NgramFeatures(ngram_sizes, np.empty(0, np.int64), np.empty(0))
    if 0 < n_toxic < n_texts:
        features = _select_ngram_features(
            examples, ngram_sizes, n_toxic, n_texts - n_toxic, max_features
        )
    if not len(features.buckets):
        log_odds = math.log(n_toxic / (n_texts - n_toxic + 1)) if n_toxic else -math.inf
        return ToxicityModel(features, np.empty(0), log_odds)
    regression = LogisticRegression(
        weightCol="weight",
        regParam=penalty / n_texts,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=60,
        tol=1e-4,
    )
    n_partitions = math.ceil(n_texts / _TEXTS_PER_TRAINING_TASK)
    fitted = regression.fit(
        _materialize_training_data(examples, features).coalesce(n_partitions)
    )
    return ToxicityModel(features, fitted.coefficients.toArray(), fitted.intercept)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose `text` scores below `threshold`, with all columns. Does not shuffle."""
    return documents.where(model.score("text") < threshold)


def _extract_hashed_ngrams(
    texts: pa.Array, sizes: Sequence[int], prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, bucket) pairs of the texts' n-grams, optionally prefiltered."""
    characters, lengths = code_points(texts)
    in_word = _IS_WORD_CHAR.take(characters, mode="clip")
    characters = characters * in_word + np.uint32(1)
    # With up to 1,023 texts, the packed pairs fit in 32 bits and sort twice as fast.
    pair_dtype = np.min_scalar_type(len(texts) * _BUCKETS + _BUCKETS - 1)
    rows = np.repeat(np.arange(len(texts), dtype=pair_dtype) << _HASH_BITS, lengths)
    hashes = np.zeros(len(rows) + 1, np.uint32)
    same_word = np.ones(len(rows) - 1, bool)
    pairs = []
    for size in range(1, max(sizes) + 1):
        hashes = (hashes[:-1] + characters[size - 1 :]) * _HASH_FACTOR
        hashes ^= hashes >> np.uint32(15)
        if size > 2:
            same_word = same_word[:-1] & in_word[size - 2 : -1]
        if size in sizes:
            is_candidate = (
                True
                if prefilter is None
                else prefilter.take(hashes >> (32 - _PREFILTER_BITS))
            )
            positions = np.flatnonzero(same_word & is_candidate)
            pairs.append(
                rows.take(positions) | hashes.take(positions) >> (32 - _HASH_BITS)
            )
    pairs = distinct(np.concatenate(pairs))
    return pairs >> _HASH_BITS, pairs & (_BUCKETS - 1)


def _select_ngram_features(
    examples: DataFrame,
    sizes: Sequence[int],
    n_toxic: int,
    n_clean: int,
    max_features: int,
) -> NgramFeatures:
    """Compute per-class document frequencies and select the top n-grams by G statistic."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _BUCKETS, np.float32)
        for batch in batches:
            rows, buckets = _extract_hashed_ngrams(batch["text"], sizes)
            weights = batch["weight"].to_numpy().astype(np.float32)
            np.add.at(
                counts, 2 * buckets + np.asarray(batch["toxic"])[rows], weights[rows]
            )
        clean, toxic = counts[::2], counts[1::2]
        nonzero = np.flatnonzero(clean + toxic)
        yield pa.record_batch(
            {"bucket": nonzero, "clean": clean[nonzero], "toxic": toxic[nonzero]}
        )

    partial_counts = map_partitions(
        examples, count_partition, "bucket bigint, clean float, toxic float"
    )
    # A task emits each bucket only once, so map-side aggregation would just waste memory.
    partial_counts = partial_counts.repartition("bucket")
    toxic = F.round(F.sum("toxic"))
    clean = F.round(F.sum("clean"))
    n_texts = n_toxic + n_clean

    def sum_g_terms(toxic_count: Column, clean_count: Column) -> Column:
        pooled_rate = (toxic_count + clean_count) / n_texts
        cells = (toxic_count, pooled_rate * n_toxic), (
            clean_count,
            pooled_rate * n_clean,
        )
        return sum(
            F.when(n > 0, 2 * n * F.ln(n / expected)).otherwise(0)
            for n, expected in cells
        )

    g_stat = sum_g_terms(toxic, clean) + sum_g_terms(n_toxic - toxic, n_clean - clean)
    smoothing = _SMOOTHING_TEXTS / n_texts
    ratio = F.ln((toxic / n_toxic + smoothing) / (clean / n_clean + smoothing))
    ngrams = partial_counts.groupBy("bucket").agg(
        g_stat.alias("evidence"), ratio.alias("ratio")
    )
    significant = ngrams.where(F.col("evidence") >= _SIGNIFICANCE_THRESHOLD)
    table = (
        significant.orderBy(F.desc("evidence"), "bucket")
        .limit(max_features)
        .toArrow()
        .sort_by("bucket")
    )
    return NgramFeatures(sizes, table["bucket"].to_numpy(), table["ratio"].to_numpy())


def _materialize_training_data(
    examples: DataFrame, features: NgramFeatures
) -> DataFrame:
    """Write the examples to shared scratch as Spark ML vectors, for reuse across iterations."""
    spark = examples.sparkSession
    vectors = per_text(features.as_vectors, VectorUDT.sqlType().simpleString(), "text")
    label = F.col("toxic").cast("double").alias("label")
    path = scratch_dir(spark, "toxicity")
    examples.select(label, "weight", vectors.alias("features")).write.parquet(path)
    schema = StructType.fromDDL("label double, weight double").add(
        "features", VectorUDT()
    )
    return spark.read.schema(schema).parquet(path)
