"""Quality filtering by outlier detection within each language and source.

Fixed thresholds suit only one kind of text: symbols are noise in prose but normal in code. Each
(language, source) group therefore gets its own baseline. Everything runs in Spark SQL, with no
Python on executors.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf.functions import ColumnOrName
from rxshelf.llm.expressions import let
from rxshelf.llm.mcd import chi_square_quantile, with_robust_distances
from rxshelf.llm.texts import WORD_PATTERN
from rxshelf.scratch import materialize

REPEAT_WINDOW = 8

# Minimum spread per feature, so small deviations are tolerated even in low-variance groups.
TOLERANCES = {
    "word_length": 0.1,
    "symbols": 0.03,
    "capitals": 0.06,
    "non_letters": 0.07,
    "duplicate_lines": 0.15,
    "repeats": 0.15,
}


def assess_quality(
    documents: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    confidence: float = 0.999,
    support: float = 0.75,
) -> DataFrame:
    """Compute quality flags and `text_statistics` per (`doc_id`, `text`, `lang`, `source`) row.

    `base_failed` flags texts that are too short or too repetitive for any source. The rest get a
    `distance` from the centre of their language and source, which is robust to an outlier fraction
    of up to `1 - support`. They are `kept` if it is within the `confidence` quantile for normally
    distributed data. To stabilise variance, word length is log-transformed and proportions use the
    arcsine square root transform.

    Returns one row per input row, including null and duplicate ids; duplicate rows each count. Null
    and empty texts have all counts 0 and fail. A null language or source forms its own group, and a
    text alone in its group is never an outlier. Texts are not truncated; other columns are ignored.
    """
    nested_stats = documents.select(
        "doc_id", "lang", "source", text_statistics("text").alias("counts")
    )
    stats = materialize(nested_stats).select("doc_id", "lang", "source", "counts.*")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < max(min_words, 1)) | is_repetitive
    features = {
        "word_length": F.ln(F.try_divide("word_chars", "n_words")),
        "symbols": _angle("n_symbols", "word_chars"),
        "capitals": _angle("n_capitals", "word_chars"),
        "non_letters": _angle("n_non_letters", "word_chars"),
        "duplicate_lines": _angle("n_dup_lines", "n_lines"),
        "repeats": _angle("n_repeat_words", "n_words"),
    }
    with_features = stats.withColumns(
        {name: F.when(~base_failed, x) for name, x in features.items()}
    )
    scored = with_robust_distances(
        with_features, ["lang", "source"], TOLERANCES, support
    )
    max_distance = math.sqrt(chi_square_quantile(confidence, len(features)))
    is_inlier = F.coalesce(F.col("distance") <= max_distance, F.lit(False))
    return scored.select(
        *stats.columns,
        base_failed.alias("base_failed"),
        F.round("distance", 6).alias("distance"),
        is_inlier.alias("kept"),
    )


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    - `n_words`, `word_chars`: the number of words and their total length.
    - `n_symbols` (any of `#*$%&|<>`), `n_capitals`, `n_non_letters`: character counts.
    - `n_lines`, `n_dup_lines`: non-blank lines, and how many of them duplicate an earlier line.
    - `n_repeat_words`: words covered by a duplicate n-gram of REPEAT_WINDOW words.
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
        "lines"
    )
    return let(
        F.struct(words, lines), lambda parts: build_counts(parts.words, parts.lines)
    )


def _angle(numerator: str, denominator: str) -> Column:
    return F.asin(F.sqrt(F.try_divide(numerator, denominator)))


def _count_repeated_words(words: Column) -> Column:
    def ngram_at(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry.window.isin(
                *(F.get(sorted_ngrams, index + offset).window for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: F.get(starts, index + 1) - start
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    def count_duplicate_ngram_words(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        # Most texts have no duplicate n-grams, and a hash set detects that faster than a sort.
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates,
            let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words),
        )

    ngrams = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), ngram_at)
    return F.coalesce(
        F.when(F.size(words) > REPEAT_WINDOW, let(ngrams, count_duplicate_ngram_words)),
        F.lit(0),
    )
