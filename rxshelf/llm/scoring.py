"""Score documents with a neural language model trained on the corpus itself.

The network predicts token classes. Every word frequent enough to learn an embedding for has its own
class, with no cap on their number, and rarer words share classes by suffix bucket. Within a shared
class, a word's probability is its share of the add-one smoothed counts, with one count reserved for
unseen words. This gives a normalized distribution over all words while rare words stay in Spark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    row_sums,
)
from rxshelf.llm.log_bilinear import LogBilinear
from rxshelf.llm.texts import chunk_batches, map_partitions, per_text, to_valid_text
from rxshelf.llm.vocabulary import (
    N_SUFFIX_BUCKETS,
    CommonTokenCounts,
    Shortlist,
    get_suffix_buckets,
    encode_tokens,
    tokenise,
)
from rxshelf.operators.joins import lookup_join
from rxshelf.scratch import materialize

# Shard boundaries of the training rounds. Texts are hashed into 64 shards, and each round starts
# from the previous round's averaged parameters. The short early rounds bring all tasks close to
# the same solution, which parameter averaging relies on.
_STRETCHES = (0, 2, 16, 64)

_MAX_COMMON_WORD_LENGTH = 64
_COUNT_CHUNK_BYTES = 2**24
_PARAMETERS_PER_BLOCK = 2**12


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its shortlist, smoothed class counts and corpus token counts."""

    network: LogBilinear
    shortlist: Shortlist
    masses: np.ndarray
    common: CommonTokenCounts
    counts: DataFrame
    n_tokens: int
    n_different: int


def train_language_model(
    documents: DataFrame,
    shortlist: int = 384,
    context_size: int = 3,
    embedding_dim: int = 16,
    common_tokens: int = 2**18,
    min_count: int = 100,
) -> LanguageModel:
    """Count all tokens in the `text` column and train the network on them for one epoch.

    Tokens seen at least `min_count` times get their own embeddings. So do the `shortlist` most
    frequent tokens, even if the corpus is too small for them to reach `min_count`.

    Tasks train in parallel and their parameters are averaged, so the network varies slightly with
    the input partitioning; the counts do not. Every task receives the counts of the tokens with
    embeddings, plus others up to `common_tokens` in total. The rest are looked up with a join.

    A null text is treated as empty and has only an end-of-text token. Duplicate rows are counted
    each time, frequency ties are broken lexicographically, and other columns are ignored. Empty
    input produces a model with an empty vocabulary.
    """
    texts = documents.select(to_valid_text())
    counts = materialize(_count_tokens(texts))
    totals = counts.groupBy("ending").agg(F.sum("count"), F.count("*")).toArrow()
    suffix_buckets, n_tokens, n_distinct = (
        column.to_numpy() for column in totals.columns
    )
    is_frequent = F.col("count") >= min_count
    vocab_size = max(counts.where(is_frequent).count(), shortlist)
    eligible = counts.where(
        is_frequent | (F.length("token") <= _MAX_COMMON_WORD_LENGTH)
    )
    tokens, token_counts = _collect_top_tokens(eligible, max(common_tokens, vocab_size))

    vocab = Shortlist(pa.concat_arrays([tokens[:vocab_size]]))
    vocab_masses = token_counts[:vocab_size] + 1.0
    suffix_masses = 1.0 + np.bincount(
        suffix_buckets, n_tokens + n_distinct, N_SUFFIX_BUCKETS
    )
    suffix_masses -= np.bincount(
        get_suffix_buckets(vocab.tokens), vocab_masses, N_SUFFIX_BUCKETS
    )
    masses = np.concatenate([vocab_masses, suffix_masses])

    network = LogBilinear(masses / masses.sum(), context_size, embedding_dim)
    shard = F.pmod(F.xxhash64("text"), F.lit(_STRETCHES[-1]))
    for start, end in pairwise(_STRETCHES):
        network = _train_network(
            network, vocab, texts.where(shard.between(start, end - 1)), start
        )
    common = CommonTokenCounts(tokens, token_counts)
    return LanguageModel(
        network,
        vocab,
        masses,
        common,
        counts,
        int(n_tokens.sum()),
        int(n_distinct.sum()),
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the model and unigram log10 probabilities of each (`doc_id`, `text`) row.

    Returns `doc_id`, `n_tokens` (words plus the end-of-text token), `n_known` (tokens seen in
    training), the add-one smoothed `unigram_score`, and the model's `score`. Only a text's rare
    tokens are shuffled, not the text itself.

    Produces one row per input row, including those with null or duplicate ids. A null or empty text
    is scored as a single end-of-text token, no text is truncated, and other columns are ignored.
    """
    network = model.network
    shortlist = model.shortlist
    common = model.common
    log_masses = np.log10(model.masses)

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens, offsets = tokenise(texts)
        class_ids = encode_tokens(tokens, shortlist)
        counts = common.of(tokens)
        class_scores = (
            network.log_probabilities(class_ids, offsets) / np.log(10)
            - log_masses[class_ids]
        )
        rare_tokens = tokens.filter(counts == 0)
        n_rare = row_sums(counts == 0, offsets)
        return to_struct_array(
            n_tokens=np.diff(offsets),
            n_common=np.diff(offsets) - n_rare,
            log_counts=row_sums(np.log10(counts + 1.0), offsets),
            log_symbols=row_sums(class_scores, offsets),
            rare=to_list_array(
                rare_tokens.cast(pa.binary()), lengths_to_offsets(n_rare)
            ),
        )

    result_type = (
        "n_tokens bigint, n_common bigint, log_counts double, log_symbols double,"
        " rare array<binary>"
    )
    sums = per_text(score_batch, result_type, "text").alias("sums")
    # `doc_id` may not be unique, so add a row id as the join key and checkpoint to keep it stable.
    with_row_id = documents.select("doc_id", sums).withColumn(
        "row", F.monotonically_increasing_id()
    )
    scored = materialize(with_row_id).select("row", "doc_id", "sums.*")
    rare_counts = lookup_join(
        scored.select("row", F.explode("rare").alias("token")), model.counts, "token"
    )
    rare_totals = rare_counts.groupBy("row").agg(
        F.count("*").alias("n_found"),
        F.sum(F.log10(F.col("count") + 1)).alias("log_found"),
    )
    n_tokens = F.col("n_tokens")
    log_counts = F.col("log_counts") + F.zeroifnull("log_found")
    log_total = float(np.log10(model.n_tokens + model.n_different + 1))
    return scored.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.zeroifnull("n_found")).alias("n_known"),
        (log_counts - n_tokens * log_total).alias("unigram_score"),
        (log_counts + F.col("log_symbols")).alias("score"),
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _COUNT_CHUNK_BYTES):
            token_arrays = [tokenise(batch["text"])[0] for batch in chunk]
            tokens, counts = pa.chunked_array(token_arrays).value_counts().flatten()
            columns = {
                "token": tokens.cast(pa.binary()),
                "ending": get_suffix_buckets(tokens),
                "n": counts,
            }
            yield pa.record_batch(columns)

    partial_counts = map_partitions(
        texts, count_partition, "token binary, ending int, n bigint"
    )
    return partial_counts.groupBy("token", "ending").agg(F.sum("n").alias("count"))


def _collect_top_tokens(counts: DataFrame, limit: int) -> tuple[pa.Array, np.ndarray]:
    # N tokens have under sqrt(2N) distinct counts. Their histogram gives a cutoff for the sort.
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequencies, bin_sizes = (column.to_numpy() for column in histogram.columns)
    cutoff = int(frequencies[np.cumsum(bin_sizes) >= limit].max(initial=0))
    top_tokens = (
        counts.where(F.col("count") >= cutoff)
        .orderBy(F.desc("count"), "token")
        .limit(limit)
    )
    table = top_tokens.toArrow()
    return (
        table["token"].cast(pa.large_binary()).combine_chunks(),
        table["count"].to_numpy(),
    )


def _train_network(
    network: LogBilinear, shortlist: Shortlist, texts: DataFrame, seed: int
) -> LogBilinear:
    """Train one network replica per task and average the parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = network.with_state(network.state)
        n_tokens = 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            tokens, offsets = tokenise(batch["text"])
            replica.train(encode_tokens(tokens, shortlist), offsets, rng)
            n_tokens += len(tokens)
        if n_tokens:
            params = replica.state.ravel()
            for start in range(0, len(params), _PARAMETERS_PER_BLOCK):
                block = params[start : start + _PARAMETERS_PER_BLOCK]
                yield pa.record_batch(
                    {"start": [start], "seen": [n_tokens], "block": [block]}
                )

    def average_blocks(group: pa.Table) -> pa.Table:
        blocks = pc.list_flatten(group["block"]).to_numpy().reshape(len(group), -1)
        mean = np.average(blocks, axis=0, weights=group["seen"].to_numpy())
        return pa.table(
            {"start": group["start"][:1], "block": [mean.astype(np.float32)]}
        )

    # Replica size grows with the vocabulary, so train one per core rather than per input split.
    coalesced = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    replicas = map_partitions(
        coalesced, train_partition, "start bigint, seen bigint, block array<float>"
    )
    means = replicas.groupBy("start").applyInArrow(
        average_blocks, "start bigint, block array<float>"
    )
    state = pc.list_flatten(means.toArrow().sort_by("start")["block"])
    return network.with_state(state.to_numpy()) if len(state) else network
