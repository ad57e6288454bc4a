"""Convert whole texts to flat NumPy arrays of words or characters, in batches of bounded size."""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxshelf.functions import ColumnOrName
from rxshelf.llm.arrays import (
    bounded_slices,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

SPACE = ord(" ")

# Working arrays are tens of times the size of a slice's text and should roughly fit the CPU cache.
SLICE_BYTES = 2**19

# Per-row overhead added to the text size, which caps a slice at 2,048 rows.
_ROW_BYTES = 256

# Every running task holds several off-heap copies of a batch, and Spark's default size is 64 MB.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_folding_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Split words either on ASCII whitespace or on any non-alphanumeric ASCII character.
WHITESPACE_FOLDING = _build_folding_table(string.whitespace.encode())
PUNCTUATION_FOLDING = _build_folding_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)

# Matches a word delimited by ASCII whitespace, for use with Spark's regex functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def to_valid_text(text: ColumnOrName = "text") -> Column:
    """Sanitize a text column for kernels: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias("text")


def text_digest() -> Column:
    """Return the SHA-256 digest of the full `text`, for use as a join key."""
    return F.unhex(F.sha2(to_valid_text(), 256)).alias("digest")


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about SLICE_BYTES of text each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    return bounded_slices(sizes, SLICE_BYTES)


def per_text(
    kernel: Callable[..., pa.Array],
    result_type: str,
    text: ColumnOrName,
    *other_cols: ColumnOrName,
) -> Column:
    """Apply `kernel` as an Arrow UDF to slices of the text column and any additional columns."""

    @F.arrow_udf(result_type)
    def apply_kernel(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0])
        return pa.concat_arrays(
            [kernel(*(column[rows] for column in columns)) for rows in slices]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return apply_kernel(to_valid_text(text), *other_cols)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to each partition, passing it record batches sliced by `text` size."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernel(
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_kernel, schema)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group batches into chunks of about `chunk_bytes`, for pre-aggregation before a shuffle."""
    total_bytes = 0

    def assign_chunk_id(batch: pa.RecordBatch) -> int:
        nonlocal total_bytes
        total_bytes += batch.nbytes
        return total_bytes // chunk_bytes

    return (chunk for _, chunk in groupby(batches, assign_chunk_id))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size on the session, unless one is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


class Words(NamedTuple):
    """Words stored as spans of a case-folded byte buffer. `offsets` marks the text boundaries."""

    folded: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = lengths_to_offsets(self.lengths), self.folded.translate(None, b" ")
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.lengths), [None, *map(pa.py_buffer, buffers)]
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))

        def hash_blocks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            blocks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
            return splitmix64(splitmix64(blocks) + lengths.astype(np.uint64))

        hashes = hash_blocks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_tail_blocks)
        shifts = 8 * concat_ranges(1, n_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_ids] + shifts, self.lengths[word_ids] - shifts
        )
        hashes[long_words] += row_sums(tail_hashes, lengths_to_offsets(n_tail_blocks))
        return hashes


def split_words(texts: pa.Array, folding: bytes) -> Words:
    """Split texts into lowercased words using WHITESPACE_FOLDING or PUNCTUATION_FOLDING."""
    raw = texts.cast(pa.large_binary())
    folded = b" ".join([b"", *raw.to_numpy(zero_copy_only=False), b" " * 8]).translate(
        folding
    )
    in_word = np.frombuffer(folded, np.uint8) != SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    text_starts = lengths_to_offsets(pc.binary_length(raw).to_numpy() + 1)
    return Words(
        folded, starts, edges[1::2] - edges[::2], np.searchsorted(starts, text_starts)
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and lengths of the lowercased texts, space-padded on both sides."""
    padded = [
        f" {text} " for text in pc.utf8_lower(texts).to_numpy(zero_copy_only=False)
    ]
    characters = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return characters, np.fromiter(map(len, padded), np.int64, len(padded))
