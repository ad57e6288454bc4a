"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names used by the operators themselves, for testing name collisions.
CONFLICTING_COLUMNS = """
    block clean count counts digest distance epoch found hits key n_tokens n_words position rank
    revealing row score spans start state sums text_hash toxic weight _fact_doc_id _range
""".split()

LONG_TEXT = " ".join(f"w{number}" for number in range(120_000))
REPEATED_TEXT = " ".join(f"said{number}" for number in range(30))

EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", "en", "web"),
    (3, " \t\n", None, "web"),
    (4, LONG_TEXT, "en", None),
    (5, "x" * 200_000, "en", "web"),
    (6, REPEATED_TEXT, "en", "web"),
    (6, REPEATED_TEXT, "en", "web"),
    (None, "a row that has no id", "fr", "news"),
    (-(2**63), "Ünïcode 字 😀\x00 text", "de", "news"),
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_document_table(rows) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text[, lang[, source]]) tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "") or None)
        for row in rows
    ]
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def make_documents_df(spark, rows, n_partitions: int = 3):
    """Build a DataFrame from `make_document_table` with the given number of partitions."""
    return spark.createDataFrame(make_document_table(rows)).repartition(n_partitions)


def with_conflicting_columns(df):
    """Add a constant string column for each name in CONFLICTING_COLUMNS."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize text into words, lowercasing only ASCII letters."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_MAP))


def prose(rng: random.Random, n_words: int, alphabet: str = "aeioubdklmnprst") -> str:
    """Generate text made of random words of two to eight letters."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
