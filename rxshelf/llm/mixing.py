"""Temperature sampling: allocate a token budget across sources and sample documents to fill it.

A source's weight is its token share raised to an exponent, then normalised. Exponent 1 preserves
the original proportions and 0 makes them uniform, at the cost of oversampling small sources.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxshelf.llm.texts import WORD_PATTERN
from rxshelf.operators.joins import materialize_and_broadcast_if_small, lookup_join
from rxshelf.operators.ordered import in_order, total
from rxshelf.scratch import materialize


class Mixture(NamedTuple):
    """A sampling plan: the chosen exponent, per-source token quotas and sampled documents.

    `sources` has `source`, `source_tokens`, `weight` and `quota`. `draws` has one row per sample:
    `doc_id`, `source`, `epoch` (zero-based), `n_tokens`, `weight` and `position`. Each source's
    samples are spread evenly over [0, 1), so sorting by `position` interleaves the sources.
    """

    exponent: float
    sources: DataFrame
    draws: DataFrame


class SourceSizes(NamedTuple):
    """Histogram of source sizes: distinct token totals and the number of sources with each."""

    tokens: np.ndarray
    n_sources: np.ndarray

    def weights(self, exponent: float) -> np.ndarray:
        """Return the normalised weight of a single source of each size."""
        raw_weights = self.tokens**exponent
        return raw_weights / (raw_weights @ self.n_sources)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights in bits, which decreases as the exponent increases."""
        weights = self.weights(exponent)
        return float(-(weights * np.log2(weights)) @ self.n_sources)

    def exponent(
        self, budget: float, target_entropy: float | None, max_epochs: float
    ) -> float:
        """Solve for the exponent at `target_entropy`, increasing it if `max_epochs` requires."""
        if target_entropy is None:
            target_entropy = (self.entropy(0) + self.entropy(1)) / 2
        entropy_exponent = _bisect(
            lambda exponent: self.entropy(exponent) <= target_entropy
        )
        epoch_limit_exponent = _bisect(
            lambda exponent: max(budget * self.weights(exponent) / self.tokens)
            <= max_epochs
        )
        return max(entropy_exponent, epoch_limit_exponent)


def plan_mixture(
    documents: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    block_documents: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Sample `budget` tokens (default: the corpus size) from (`doc_id`, `source`, `text`) rows.

    `target_entropy` is in bits and defaults to the midpoint between the entropies of the original
    and uniform source distributions. No source is sampled for more than `max_epochs` epochs. This
    limit takes precedence over the entropy target, and a budget that exceeds it raises ValueError.
    `tokens` is the per-row token count expression and defaults to the word count.

    Each source's documents are hashed into blocks. Every epoch reads the blocks, and the documents
    within them, in a new seeded order until the quota is met, to within half a document. Source-wide
    running totals are computed only over blocks, so no task sorts an entire source. The sample is
    independent of partitioning.

    Documents with no tokens, such as null and empty texts, are never sampled. Null sources and ids
    are valid keys. Rows with the same id and source count as one document with their tokens summed.
    Empty input yields no samples, and other columns are ignored.
    """
    if max_epochs <= 0 or block_documents < 1 or (budget is not None and budget < 1):
        raise ValueError("the budget, the epochs and the block size must be positive")
    tokens = F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    token_counts = documents.groupBy("doc_id", "source").agg(
        F.sum(tokens).alias("n_tokens")
    )
    token_counts = materialize(token_counts.where(F.col("n_tokens") > 0))
    n_blocks = F.ceil(F.count("*") / block_documents).alias("n_blocks")
    sources = token_counts.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens"), n_blocks
    )
    sources = materialize(sources)

    # Safe to collect: distinct totals sum to at most the corpus size N, giving under sqrt(2N) rows.
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes = SourceSizes(
        *(column.to_numpy().astype(np.float64) for column in histogram.columns)
    )
    total_tokens = float(sizes.tokens @ sizes.n_sources)
    budget = total_tokens if budget is None else budget
    if total_tokens and budget > max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens need more than {max_epochs} epochs of {total_tokens:.0f}"
        )
    exponent = (
        sizes.exponent(budget, target_entropy, max_epochs) if total_tokens else 1.0
    )
    weight = F.pow("source_tokens", exponent) / float(
        sizes.tokens**exponent @ sizes.n_sources
    )
    sources = sources.withColumns({"weight": weight, "quota": weight * budget})
    draws = _sample_documents(
        token_counts, materialize_and_broadcast_if_small(sources), seed
    )
    return Mixture(exponent, sources.drop("n_blocks"), draws)


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """Return the rows sampled by `plan_mixture`, once per draw, with `epoch` and `position`.

    Existing `epoch` and `position` columns are replaced; all other columns are preserved.
    """
    draws = plan_mixture(documents, **options).draws
    draws = materialize_and_broadcast_if_small(
        draws.select("doc_id", "source", "epoch", "position")
    )
    return lookup_join(documents.drop("epoch", "position"), draws, ["doc_id", "source"])


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Find the point in [0, 1] where a monotonic predicate becomes true, or 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _sample_documents(
    token_counts: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    def seeded_hash(*columns: str) -> Column:
        return F.xxhash64(F.lit(seed), "source", *columns)

    bucketed = lookup_join(token_counts, sources, "source")
    bucketed = bucketed.withColumn("block", F.pmod(seeded_hash("doc_id"), "n_blocks"))
    last_epoch = F.greatest(
        F.ceil(F.col("quota") / F.col("source_tokens")) - 1, F.lit(0)
    )
    blocks = bucketed.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("block_tokens"), F.max(last_epoch).alias("last_epoch")
    )
    block_epochs = blocks.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), "last_epoch"))
    )
    block_epochs = in_order(
        block_epochs, ["source"], ["epoch", seeded_hash("epoch", "block"), "block"]
    )
    block_epochs = block_epochs.before(block_start=total("block_tokens")).rows

    candidates = lookup_join(
        bucketed, block_epochs.drop("block_tokens", "last_epoch"), ["source", "block"]
    )
    block_window = Window.partitionBy("source", "block", "epoch")
    running_tokens = F.sum("n_tokens").over(
        block_window.orderBy(seeded_hash("epoch", "doc_id"), "doc_id")
    )
    midpoint = F.col("block_start") + running_tokens - F.col("n_tokens") / 2
    position = (midpoint / F.col("quota")).alias("position")
    draws = candidates.select(
        "doc_id", "source", "epoch", "n_tokens", "weight", position
    )
    return draws.where(F.col("position") < 1)
