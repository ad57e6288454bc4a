"""Tokenisation, token class encoding and common-token counts for the language model."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxshelf.llm.arrays import splitmix64, lengths_to_offsets
from rxshelf.llm.texts import WHITESPACE_FOLDING, Words, split_words

N_SUFFIX_BUCKETS = 128

_SUFFIX_BUCKET_TABLE = (
    (splitmix64(np.arange(2**16)) % N_SUFFIX_BUCKETS).astype(np.int32).reshape(256, 256)
)


def tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each text's ASCII-lowercased words and empty end-of-text token, with row offsets."""
    words = split_words(texts, WHITESPACE_FOLDING)
    terminated = words._replace(lengths=np.insert(words.lengths, words.offsets[1:], 0))
    return terminated.spellings(), lengths_to_offsets(words.counts + 1)


def get_suffix_buckets(tokens: pa.Array) -> np.ndarray:
    """Hash each token's last two bytes to a bucket in [0, N_SUFFIX_BUCKETS)."""
    token_bytes, starts, lengths, _ = _as_words(tokens)
    data = np.frombuffer(token_bytes, np.uint8)
    last, second_last = (
        data[starts + lengths - offset] * (lengths >= offset) for offset in (1, 2)
    )
    return _SUFFIX_BUCKET_TABLE[second_last, last]


class Shortlist:
    """A static hash table of distinct tokens that resolves collisions by linear probing."""

    def __init__(self, tokens: pa.Array):
        self.tokens = tokens
        self._places = table = np.full(
            2 ** (6 * len(tokens)).bit_length(), -1, np.int32
        )
        pending = np.arange(len(tokens))
        slots = _hash_to_slots(tokens, table)
        while len(pending):
            is_free = table[slots] < 0
            table[slots[is_free]] = pending[is_free]
            collided = table[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(table)

    def __len__(self) -> int:
        return len(self.tokens)

    def places(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's index in the shortlist, or -1 if it is absent."""
        slots = _hash_to_slots(tokens, self._places)
        indices = self._places[slots]
        pending = np.flatnonzero(indices >= 0)
        while len(pending):
            is_mismatch = pc.not_equal(
                self.tokens.take(indices[pending]), tokens.take(pending)
            )
            pending = pending[np.asarray(is_mismatch)]
            slots[pending] = (slots[pending] + 1) % len(self._places)
            indices[pending] = self._places[slots[pending]]
            pending = pending[indices[pending] >= 0]
        return indices


def encode_tokens(tokens: pa.Array, shortlist: Shortlist) -> np.ndarray:
    """Map tokens to class ids: the shortlist index, or else shortlist size plus suffix bucket."""
    indices = shortlist.places(tokens)
    return np.where(indices >= 0, indices, len(shortlist) + get_suffix_buckets(tokens))


class CommonTokenCounts:
    """A static hash table of token counts, built from tokens sorted by descending count.

    Each slot holds one token. The few that hash to an occupied slot are treated as rare tokens.
    """

    def __init__(self, tokens: pa.Array, counts: np.ndarray):
        # Empty slots point to a trailing sentinel entry with a count of 0.
        self._tokens = pa.concat_arrays([tokens, pa.array([b""], tokens.type)])
        self._counts = np.append(counts, 0)
        self._places = np.full(
            2 ** (6 * len(tokens)).bit_length(), len(tokens), np.int32
        )
        slots = _hash_to_slots(tokens, self._places)
        np.minimum.at(self._places, slots, np.arange(len(tokens), dtype=np.int32))

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's count, or 0 if it is not in the table."""
        indices = self._places[_hash_to_slots(tokens, self._places)]
        return self._counts[indices] * np.asarray(
            pc.equal(self._tokens.take(indices), tokens)
        )


def _hash_to_slots(tokens: pa.Array, table: np.ndarray) -> np.ndarray:
    return _as_words(tokens).hashes().view(np.int64) & (len(table) - 1)


def _as_words(tokens: pa.Array) -> Words:
    _, offsets, data = tokens.buffers()
    offsets = np.frombuffer(offsets, np.int64)[tokens.offset :][: len(tokens) + 1]
    padded = b"".join([data or b"", bytes(8)])
    return Words(padded, offsets[:-1], np.diff(offsets), np.array([0, len(tokens)]))
