"""Redact personal data and the terms that could re-identify it (Sánchez and Batet, 2016).

Masking an address helps little if the surname next to it is unique in the corpus. An entity's
information content is -log p(entity) bits, of which a term discloses
log(p(entity | term) / p(entity)), their pointwise mutual information. Both are estimated from
document frequencies. A term that discloses too large a fraction is truncated to its stem (its first
few characters), or fully redacted if the stem still discloses too much.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf.llm.arrays import (
    to_list_array,
    to_struct_array,
    distinct_per_row,
    splitmix64,
    lengths_to_offsets,
)
from rxshelf.llm.identifiers import PREFILTER_PATTERN, Mention, find_identifiers
from rxshelf.llm.texts import (
    PUNCTUATION_FOLDING,
    chunk_batches,
    map_partitions,
    per_text,
    split_words,
    to_valid_text,
)
from rxshelf.operators.joins import materialize_and_broadcast_if_small, lookup_join
from rxshelf.scratch import materialize

STEM_CHARACTERS = 3
REDACTION_PLACEHOLDER = "[REDACTED]"

_COUNT_CHUNK_BYTES = 2**23
_SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
_ARROW_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class SanitisationPolicy(NamedTuple):
    """Thresholds and scope for masking revealing terms.

    A term and an entity co-occur in every document that contains both, at any distance. The term is
    revealing if it discloses at least `max_disclosure` of the entity's information content. By
    default one co-occurrence is enough, since a name that appears once is the worst case. Raising
    `min_texts`, the number of distinct texts in which they must co-occur, avoids masking rare words
    that co-occur by chance. Revealing terms are masked throughout documents that contain personal
    data, or in all documents if `everywhere` is set.
    """

    max_disclosure: float = 0.9
    min_texts: int = 1
    everywhere: bool = False


def sanitise(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Sanitise `text` and add the `spans` of the original text that were replaced.

    Each span has a `kind`, a `start` and an exclusive `end`, with offsets in code points. Identifier
    spans come first, ordered by kind and start, and are replaced by a placeholder such as `[EMAIL]`.
    Spans of kind `term` follow: words split on ASCII punctuation and compared ignoring ASCII case.
    Overlapping spans get a single replacement.

    All rows are preserved, and identical texts give identical results regardless of id. Null text
    stays null and, like empty text, has no spans. Texts are not truncated. Duplicate rows count as
    separate documents but as one distinct text. An existing `spans` column is replaced; other
    columns pass through.
    """
    rows = documents.select(
        F.xxhash64(to_valid_text()).alias("text_hash"), F.struct("*").alias("row")
    )
    joined = lookup_join(
        rows,
        materialize_and_broadcast_if_small(_collect_terms_to_mask(documents, policy)),
        "text_hash",
        "left",
    )
    result_schema = f"text string, spans {_SPANS}"
    redaction = per_text(_redact_texts, result_schema, "row.text", "revealing").alias(
        "clean"
    )
    redacted = joined.select("row", redaction)
    row = F.col("row").withField("text", F.coalesce("clean.text", "row.text"))
    row = row.withField("spans", F.col("clean.spans"))
    return redacted.select(row.alias("row")).select("row.*")


def _collect_terms_to_mask(
    documents: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the comma-separated hashes of the `revealing` terms and stems per `text_hash`."""
    texts = documents.select(to_valid_text())
    in_scope = (
        texts
        if policy.everywhere
        else texts.where(F.col("text").rlike(PREFILTER_PATTERN))
    )
    terms_and_entities = per_text(
        lambda batch: _extract_terms_and_entities(batch, policy),
        "terms array<bigint>, entities array<string>",
        "text",
    )
    parsed_texts = in_scope.select(
        F.xxhash64("text").alias("text_hash"), terms_and_entities.alias("found")
    )
    parsed_texts = materialize(parsed_texts.select("text_hash", "found.*"))
    revealing_terms = materialize_and_broadcast_if_small(
        _find_revealing_terms(texts, parsed_texts, policy)
    )
    matched_terms = lookup_join(
        parsed_texts.select("text_hash", F.explode("terms").alias("term")),
        revealing_terms,
        "term",
    )
    hashes_csv = F.concat_ws(",", F.collect_set(F.col("term").cast("string")))
    return matched_terms.groupBy("text_hash").agg(hashes_csv.alias("revealing"))


def _find_revealing_terms(
    texts: DataFrame, parsed_texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the terms and stems that reach the disclosure threshold for any entity."""
    n_documents = texts.count()
    mentions = materialize(_group_entities(parsed_texts))
    term_doc_freq = F.col("with_term")
    entity_doc_freq = F.col("with_entity")
    # A more frequent term cannot reach the threshold, even if it is in all the entity's documents.
    max_doc_freq = F.ceil(
        entity_doc_freq
        * F.pow(n_documents / entity_doc_freq, 1 - policy.max_disclosure)
    )
    freq_bounds = mentions.groupBy("text_hash").agg(
        F.max(max_doc_freq).alias("widest_reach")
    )
    pii_texts = (
        parsed_texts.where(F.size("entities") > 0)
        .drop("entities")
        .dropDuplicates(["text_hash"])
    )
    text_terms = (
        pii_texts.join(freq_bounds, "text_hash")
        .withColumn("term", F.explode("terms"))
        .drop("terms")
    )
    terms_with_freq = lookup_join(text_terms, _document_frequencies(texts), "term")
    rare_terms = terms_with_freq.where(term_doc_freq <= F.col("widest_reach"))
    cooccurrences = lookup_join(rare_terms, mentions, "text_hash").where(
        term_doc_freq <= max_doc_freq
    )
    pairs = cooccurrences.groupBy(
        "entity_group", "with_entity", "term", "with_term"
    ).agg(F.sum("copies").alias("with_both"), F.count("*").alias("n_texts"))
    disclosure = disclosure_ratio(
        F.col("with_both"), term_doc_freq, entity_doc_freq, n_documents
    )
    supported_pairs = pairs.where(F.col("n_texts") >= policy.min_texts)
    return (
        supported_pairs.where(disclosure >= policy.max_disclosure)
        .select("term")
        .distinct()
    )


def _group_entities(parsed_texts: DataFrame) -> DataFrame:
    """Group entities that occur in the same texts, with one row per `text_hash` and `entity_group`.

    `copies` counts the rows with that text, and `with_entity` is the entity's document frequency.
    Entities in exactly the same texts are revealed by the same terms. Grouping them avoids a cross
    product of every address with every name in a text such as a contact directory.
    """
    text_entities = parsed_texts.select(
        "text_hash", F.explode("entities").alias("entity")
    )
    mentions = text_entities.groupBy("text_hash", "entity").agg(
        F.count("*").alias("copies")
    )
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.bit_xor("text_hash").alias("entity_group"),
    )
    return lookup_join(mentions, entities, "entity").drop("entity").distinct()


def disclosure_ratio(
    joint_doc_freq: Column,
    term_doc_freq: Column,
    entity_doc_freq: Column,
    n_documents: int,
) -> Column:
    """Estimate the fraction of an entity's information a term discloses, from document frequencies.

    Returns null for an entity that occurs in every document, as its information content is zero.
    """
    information_content = F.ln(n_documents / entity_doc_freq)
    return F.try_divide(
        F.ln(joint_doc_freq / term_doc_freq) + information_content, information_content
    )


def _document_frequencies(texts: DataFrame) -> DataFrame:
    """Compute the document frequency (`with_term`) of every `term` and stem in the corpus."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _COUNT_CHUNK_BYTES):
            term_hashes = [_Terms(batch["text"]).per_text()[0] for batch in chunk]
            terms, counts = np.unique(np.concatenate(term_hashes), return_counts=True)
            yield pa.record_batch({"term": terms, "n": counts})

    partial_counts = map_partitions(texts, count_terms, "term bigint, n bigint")
    return partial_counts.groupBy("term").agg(F.sum("n").alias("with_term"))


class _Terms:
    """A tokenised batch of texts. `hashes` has one (word hash, stem hash) row per word."""

    def __init__(self, texts: pa.Array):
        self._words = words = split_words(texts, PUNCTUATION_FOLDING)
        self._text_starts = (
            lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
        )
        utf8_bytes = np.frombuffer(words.folded, np.uint8)
        utf8_widths = np.array([1] * 12 + [2, 2, 3, 4])
        stem_lengths = np.zeros_like(words.lengths)
        for _ in range(STEM_CHARACTERS):
            stem_lengths = np.minimum(
                stem_lengths
                + utf8_widths[utf8_bytes[words.starts + stem_lengths] >> 4],
                words.lengths,
            )
        hash_columns = [
            words.hashes(),
            splitmix64(words._replace(lengths=stem_lengths).hashes()),
        ]
        self.hashes = np.column_stack(hash_columns).view(np.int64)

    def per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct term and stem hashes, with per-text offsets."""
        return distinct_per_row(self.hashes.ravel(), 2 * self._words.offsets)

    def of_text(self, row: int, mentions: Sequence[Mention]) -> tuple[np.ndarray, ...]:
        """Return the starts, ends (in code points) and hashes of a text's words outside mentions."""
        words, (text_start, text_end) = self._words, self._text_starts[row : row + 2]
        utf8_bytes = np.frombuffer(words.folded, np.uint8)[text_start:text_end]
        char_offsets = lengths_to_offsets(utf8_bytes & 0xC0 != 0x80)
        word_slice = slice(*words.offsets[row : row + 2])
        starts = char_offsets[words.starts[word_slice] - text_start]
        ends = char_offsets[
            words.starts[word_slice] + words.lengths[word_slice] - text_start
        ]
        outside_mentions = np.ones(len(starts), bool)
        for mention in mentions:
            first_overlap = np.searchsorted(ends, mention.start, "right")
            outside_mentions[first_overlap : np.searchsorted(starts, mention.end)] = (
                False
            )
        return (
            starts[outside_mentions],
            ends[outside_mentions],
            self.hashes[word_slice][outside_mentions],
        )


def _find_mentions(texts: pa.Array) -> dict[int, list[Mention]]:
    """Map row indices to their identifier mentions, omitting rows with none."""
    candidate_rows = np.flatnonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).tolist()
    return {
        row: mentions
        for row in candidate_rows
        if (mentions := find_identifiers(texts[row].as_py()))
    }


def _extract_terms_and_entities(
    texts: pa.Array, policy: SanitisationPolicy
) -> pa.Array:
    """Extract the distinct terms and entities of each text in scope for term masking."""
    mentions_by_row = _find_mentions(texts)
    rows = range(len(texts))
    in_scope = [policy.everywhere or row in mentions_by_row for row in rows]
    entities = [
        sorted(
            {
                f"{mention.kind}:{mention.value}"
                for mention in mentions_by_row.get(row, [])
            }
        )
        for row in rows
    ]
    return to_struct_array(
        terms=to_list_array(*_Terms(pc.if_else(in_scope, texts, "")).per_text()),
        entities=pa.array(entities, pa.list_(pa.string())),
    )


def _redact_texts(texts: pa.Array, revealing: pa.Array) -> pa.Array:
    """Return the redacted text (null if unchanged) and the replaced spans for each row."""
    mentions_by_row = _find_mentions(texts)
    rows_to_mask = np.flatnonzero(revealing.is_valid()).tolist()
    terms = _Terms(texts.filter(revealing.is_valid()))
    replacements_by_row = {
        row: [
            mention._replace(value=f"[{mention.kind.upper()}]") for mention in mentions
        ]
        for row, mentions in mentions_by_row.items()
    }
    for filtered_index, row in enumerate(rows_to_mask):
        text = texts[row].as_py()
        starts, ends, hashes = terms.of_text(
            filtered_index, mentions_by_row.get(row, [])
        )
        is_revealing = np.isin(
            hashes, np.array(revealing[row].as_py().split(","), np.int64)
        )
        for word_index in np.flatnonzero(is_revealing[:, 0]):
            start = int(starts[word_index])
            end = int(ends[word_index])
            has_safe_stem = (
                end - start > STEM_CHARACTERS and not is_revealing[word_index, 1]
            )
            value = (
                text[start : start + STEM_CHARACTERS] + "*"
                if has_safe_stem
                else REDACTION_PLACEHOLDER
            )
            replacements_by_row.setdefault(row, []).append(
                Mention("term", start, end, value)
            )
    redacted = [None] * len(texts)
    spans = [[]] * len(texts)
    for row, replacements in replacements_by_row.items():
        redacted[row] = _apply_replacements(texts[row].as_py(), replacements)
        spans[row] = [replacement[:3] for replacement in replacements]
    return to_struct_array(
        text=pa.array(redacted, pa.string()), spans=pa.array(spans, _ARROW_SPANS)
    )


def _apply_replacements(text: str, replacements: Sequence[Mention]) -> str:
    parts, cursor = [], 0
    for replacement in sorted(replacements, key=lambda span: (span.start, -span.end)):
        if replacement.start >= cursor:
            parts += [text[cursor : replacement.start], replacement.value]
        cursor = max(cursor, replacement.end)
    return "".join([*parts, text[cursor:]])
