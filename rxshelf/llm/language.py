"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram vector is the element-wise product
(binding) of its letter vectors, each rotated by its position. A text profile is the sum (bundle) of
its trigram vectors, and a language prototype is the sum of its text profiles. Unrelated trigrams
are nearly orthogonal, so the cosine similarity of two profiles approximates that of their trigram
counts, with a dimensionality that is independent of the alphabet.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf.functions import ColumnOrName
from rxshelf.llm.arrays import (
    to_struct_array,
    distinct,
    splitmix64,
    lengths_to_offsets,
    run_start_mask,
)
from rxshelf.llm.texts import (
    SPACE,
    code_points,
    map_partitions,
    per_text,
    to_valid_text,
)

UNDETERMINED = "und"

# Sized to fit in the CPU cache. Must not exceed 255, since rare trigrams are summed as uint8.
_TRIGRAM_BATCH_SIZE = 96

# Adding a vector to one group costs about as much as a matrix product over this many groups.
_GROUP_BATCH_SIZE = 8

_Bind = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LanguagePrototypes:
    """Languages in alphabetical order, with a unit-length prototype vector for each."""

    languages: list[str]
    vectors: np.ndarray

    def identify(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of the nearest language (`lang_pred`) and cosine similarity (`score`).

        Scores are clipped to [0, 1]. The result is `und` with score 0 if the text is null or has no
        letters, or if no languages were learned. Ties go to the first language alphabetically.
        Texts are never truncated.
        """
        return per_text(self._nearest, "lang_pred string, score double", text)

    def _nearest(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            profiles = bundle_trigrams(
                texts, np.arange(len(texts)), self.vectors.shape[1]
            ).astype(np.float64)
            norms = np.linalg.norm(profiles, axis=1)
            has_letters = norms > 0
            similarities = (
                (profiles @ self.vectors.T)[has_letters] / norms[has_letters, None]
            ).round(9)
            predictions[has_letters] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[has_letters] = similarities.max(axis=1).clip(0, 1)
        return to_struct_array(
            lang_pred=pa.array(predictions, pa.string()), score=scores
        )


def train_language_prototypes(
    examples: DataFrame, dimensions: int = 2048, max_languages: int = 1000
) -> LanguagePrototypes:
    """Train one prototype per language from (`text`, `lang`) rows.

    Each task emits one partial sum per language, regardless of row count. Rows with no language or
    no letters contribute nothing, duplicate rows each count, and other columns are ignored.
    Prototypes are sent to every task, so exceeding `max_languages` raises a ValueError.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def bundle_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            profiles = bundle_trigrams(
                batch["text"], languages.indices.to_numpy(), dimensions
            )
            for language, vector in zip(languages.dictionary.to_pylist(), profiles):
                sums[language] += vector.astype(np.int64)
        for language, vector in sums.items():
            yield pa.record_batch({"lang": [language], "vector": [vector]})

    labelled = examples.select(to_valid_text(), F.col("lang").cast("string")).dropna()
    partial_sums = map_partitions(
        labelled, bundle_by_language, "lang string, vector array<bigint>"
    )
    exploded = partial_sums.select(
        "lang", F.posexplode("vector").alias("place", "value")
    )
    sums = exploded.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    max_rows = max_languages * dimensions
    table = (
        sums.limit(max_rows + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )
    if len(table) > max_rows:
        raise ValueError(f"the examples have more than {max_languages} languages")
    vectors = table["value"].to_numpy().reshape(-1, dimensions).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    languages = table["lang"].to_numpy()[::dimensions][norms > 0].tolist()
    return LanguagePrototypes(languages, vectors[norms > 0] / norms[norms > 0, None])


def bundle_trigrams(texts: pa.Array, groups: np.ndarray, dimensions: int) -> np.ndarray:
    """Sum the trigram vectors of the texts in each group. Group ids start at 0.

    Common trigrams are summed by multiplying a count matrix by their vectors. Most trigrams are
    rare and would make that matrix sparse, so their vectors are added only where they occur.
    """
    alphabet, group_ids, trigrams, counts = _count_trigrams(texts, groups)
    letter_vectors = letter_bits(alphabet, dimensions)
    rotated = [
        np.packbits(np.roll(letter_vectors, 2 - position, axis=1), axis=1)
        for position in range(3)
    ]

    def bind(codes: np.ndarray) -> np.ndarray:
        letter_indices = np.unravel_index(codes, (len(alphabet),) * 3)
        # A set bit encodes -1, so multiplication is XOR.
        left, middle, right = (
            bits.take(indices, axis=0) for bits, indices in zip(rotated, letter_indices)
        )
        return np.unpackbits(left ^ middle ^ right, axis=1)

    negative_counts = np.zeros((groups.max() + 1, dimensions), np.float32)
    columns = np.cumsum(run_start_mask(trigrams)) - 1
    is_rare = np.bincount(columns, counts)[columns] * _GROUP_BATCH_SIZE < len(
        negative_counts
    )
    _add_common_trigrams(
        negative_counts, bind, group_ids[~is_rare], trigrams[~is_rare], counts[~is_rare]
    )
    _add_rare_trigrams(
        negative_counts, bind, group_ids[is_rare], trigrams[is_rare], counts[is_rare]
    )
    return (
        np.bincount(group_ids, counts, len(negative_counts))[:, None]
        - 2 * negative_counts
    )


def letter_bits(characters: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a fixed random bit vector per code point, where 1 encodes -1 and 0 encodes +1."""
    seeds = characters.astype(np.int64)[:, None] << 32 | np.arange(dimensions // 64)
    return np.unpackbits(splitmix64(seeds).astype("<u8").view(np.uint8), axis=1)


def _add_common_trigrams(
    sums: np.ndarray,
    bind: _Bind,
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Bind each distinct trigram once and update all group sums with a matrix product."""
    is_run_start = run_start_mask(trigrams)
    unique_trigrams = trigrams[is_run_start]
    columns = np.cumsum(is_run_start) - 1
    for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
        end = start + _TRIGRAM_BATCH_SIZE
        vectors = bind(unique_trigrams[start:end]).astype(np.float32)
        batch = slice(*np.searchsorted(columns, [start, end]))
        count_matrix = np.zeros((len(sums), len(vectors)), np.float32)
        count_matrix[group_ids[batch], columns[batch] - start] = counts[batch]
        sums += count_matrix @ vectors


def _add_rare_trigrams(
    sums: np.ndarray,
    bind: _Bind,
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Bind each trigram occurrence and add it only to the sum of its own group."""
    order = np.argsort(group_ids)
    occurrences = np.repeat(trigrams[order], counts[order])
    offsets = lengths_to_offsets(np.bincount(group_ids, counts, len(sums)))
    for group_sum, group_trigrams in zip(sums, np.split(occurrences, offsets[1:-1])):
        for start in range(0, len(group_trigrams), _TRIGRAM_BATCH_SIZE):
            group_sum += bind(group_trigrams[start : start + _TRIGRAM_BATCH_SIZE]).sum(
                axis=0, dtype=np.uint8
            )


def _count_trigrams(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the alphabet and (group, trigram, count) in trigram order; non-letters are spaces."""
    characters, lengths = code_points(texts)
    letters = [code for code in distinct(characters).tolist() if chr(code).isalpha()]
    alphabet = np.array([SPACE, *letters])
    n_symbols = len(alphabet)
    n_groups = int(groups.max()) + 1
    # 32-bit keys sort twice as fast, and only large alphabets need 64 bits.
    key_dtype = np.uint32 if n_symbols**3 * n_groups < 2**32 else np.int64
    symbol_lookup = np.zeros(characters.max() + 1, key_dtype)
    symbol_lookup[alphabet] = np.arange(n_symbols)
    symbols = symbol_lookup[characters]
    codes = (symbols[:-2] * n_symbols + symbols[1:-1]) * n_symbols + symbols[2:]
    group_ids = np.repeat(groups.astype(key_dtype), lengths)[1:-1]
    keys, counts = np.unique(codes * n_groups + group_ids, return_counts=True)
    trigrams, group_ids = np.divmod(keys, n_groups)
    # Texts are padded with spaces, so a trigram centred on a letter never spans two texts.
    is_letter_centred = trigrams // n_symbols % n_symbols > 0
    return (
        alphabet,
        group_ids[is_letter_centred],
        trigrams[is_letter_centred],
        counts[is_letter_centred],
    )
