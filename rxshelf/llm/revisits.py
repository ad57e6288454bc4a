"""Resolve not-modified revisit records in web archives (WARC 1.1, section 6.7.3).

When a server returns "304 Not Modified", the crawler stores only that response. The page is
reconstructed from the latest earlier full response for the URL, with its headers updated as an
HTTP cache would update them (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxshelf.functions import ColumnOrName
from rxshelf.llm.expressions import let
from rxshelf.operators.joins import materialize_and_broadcast_if_small, lookup_join
from rxshelf.operators.ordered import running_max, in_order
from rxshelf.operators.selection import union_all
from rxshelf.scratch import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Connection-specific headers, which are never forwarded.
HOP_BY_HOP = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

# Headers that describe the stored payload. A response without a body must not overwrite them.
PAYLOAD_FIELDS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

# Tracking and empty query parameters, which do not identify the resource.
_TRACKING = r"(?i)^(utm_[^=]*|fbclid|gclid)(=|$)|^$"
_URL = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"

# A percent-encoded byte, characters that must be encoded, and those that never need encoding.
_ESCAPE = "%[0-9A-Fa-f]{2}"
_UNSAFE = r"[^\x21-\x7E]+"
_UNRESERVED = "[A-Za-z0-9._~-]"


def canonical_url(url: ColumnOrName) -> Column:
    """Return the canonical form of a URL, or null if the input is not an absolute URL.

    Lower-cases the scheme and host, and strips enclosing angle brackets, credentials, default
    ports, the fragment and tracking parameters. An empty path becomes `/`, and query parameters are
    sorted. Percent-encoding and dot segments are normalised per RFC 3986, section 6.2.2.
    """

    def canonicalize(trimmed_url: Column) -> Column:
        scheme, host, path, query = (
            F.regexp_extract(trimmed_url, _URL, group) for group in range(1, 5)
        )
        origin = F.lower(F.concat(scheme, host))
        origin = F.regexp_replace(
            origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2"
        )
        params = F.filter(
            F.split(let(query, _normalize_percent_encoding), "&"),
            lambda param: ~param.rlike(_TRACKING),
        )
        query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
        base_url = F.concat(
            origin, let(let(path, _normalize_percent_encoding), _remove_dot_segments)
        )
        return F.when(host != "", F.concat_ws("?", base_url, query))

    return let(F.btrim(url, F.lit("<> ")), canonicalize)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each not-modified WARC revisit record to its original response.

    `records` has `record_id`, `warc_type`, `profile`, `target_uri`, `warc_date`, `http_head` (the
    raw status line and headers) and `payload`. A full response has type `response`, status 200 and
    a non-null id, and only matches revisits with a strictly later date.

    Returns the revisit's `record_id`, `canonical_url` and `warc_date`, the `original_id` and
    `original_date` of the latest matching response, and an `outcome`:

    - `resolved`: the validators match, or the revisit has none. Only this outcome populates the
      merged `headers`, as (`name`, `value`) with lower-case names, and the response's `payload`.
    - `validator_mismatch`: the server confirmed a version that is not in the archive.
    - `no_original`: there is no earlier full response.
    - `unusable`: the revisit has no date or no valid URL.

    Timestamp ties between responses are broken by the highest id. Duplicate revisits each produce
    a row, while responses are deduplicated. A null `http_head` has no headers, payloads pass through
    unchanged (null or any size), and other columns are ignored. Only keys are sorted, with hot URLs
    split across tasks, and only referenced payloads are shuffled.
    """
    warc_type = F.lower("warc_type")
    is_revisit = (warc_type == "revisit") & F.col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    is_full_response = (warc_type == "response") & F.col("http_head").rlike(
        r"^HTTP/\S+ +200\b"
    )
    url = canonical_url("target_uri").alias("canonical_url")
    revisits = records.where(is_revisit).select(
        url, "warc_date", "record_id", "http_head"
    )
    response_key = F.struct("warc_date", "record_id", F.xxhash64("target_uri")).alias(
        "response"
    )
    responses = records.where(is_full_response).dropna(
        subset=["warc_date", "record_id"]
    )
    response_events = responses.select(url, "warc_date", response_key)

    # As-of join: union revisits and responses into a timeline per URL, then forward-fill responses.
    timeline = in_order(
        union_all([revisits, response_events]),
        ["canonical_url"],
        ["warc_date", "response", "record_id"],
    )
    forward_filled = timeline.before(latest=running_max("response")).rows.where(
        F.isnull("response")
    )
    latest_response = F.when(F.isnotnull("canonical_url"), F.col("latest")).alias(
        "response"
    )
    matched_revisits = materialize(
        forward_filled.select(*revisits.columns, latest_response)
    )

    stored_responses = responses.select(
        response_key, F.struct("http_head", "payload").alias("stored")
    )
    originals = _deduplicate_responses(
        _prefilter_referenced_responses(stored_responses, matched_revisits),
        timeline.rows,
    )
    joined = lookup_join(matched_revisits, originals, "response", "left").withColumns(
        {
            "original_id": F.col("response.record_id"),
            "original_date": F.col("response.warc_date"),
            "old": parse_header_fields("stored.http_head"),
            "new": parse_header_fields("http_head"),
        }
    )
    outcome = (
        F.when(
            F.col("canonical_url").isNull() | F.col("warc_date").isNull(), "unusable"
        )
        .when(F.col("original_id").isNull(), "no_original")
        .when(_validators_match(F.col("old"), F.col("new")), "resolved")
        .otherwise("validator_mismatch")
    )
    is_resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "canonical_url",
        "warc_date",
        "original_id",
        "original_date",
        "outcome",
        F.when(is_resolved, _merge_revisit_headers(F.col("old"), F.col("new"))).alias(
            "headers"
        ),
        F.when(is_resolved, F.col("stored.payload")).alias("payload"),
    )


def parse_header_fields(http_head: ColumnOrName) -> Column:
    """Parse HTTP headers into (`name`, `value`) structs, preserving order and lower-casing names."""
    unfolded = F.regexp_replace(F.coalesce(http_head, F.lit("")), r"\r?\n[ \t]+", " ")
    lines = F.regexp_extract_all(unfolded, F.lit(r"(?md)^[^\s:]+:[^\r\n]*"), 0)
    return F.transform(
        lines,
        lambda line: F.struct(
            F.lower(F.substring_index(line, ":", 1)).alias("name"),
            F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t")).alias(
                "value"
            ),
        ),
    )


def _normalize_percent_encoding(part: Column) -> Column:
    """Decode unreserved characters, upper-case other escapes and UTF-8 escape unsafe characters."""

    def normalize_token(token: Column) -> Column:
        decoded = F.char(F.conv(token.substr(2, 2), 16, 10).cast("int"))
        normalized_escape = F.when(decoded.rlike(_UNRESERVED), decoded).otherwise(
            F.upper(token)
        )
        return (
            F.when(token.rlike(_ESCAPE), normalized_escape)
            .when(token.rlike(_UNSAFE), F.regexp_replace(F.hex(token), "..", "%$0"))
            .otherwise(token)
        )

    tokens = F.regexp_extract_all(
        part, F.lit(f"{_ESCAPE}|{_UNSAFE}|{_UNRESERVED}+|."), 0
    )
    normalized = F.array_join(F.transform(tokens, normalize_token), "")
    return F.when(part.rlike(f"{_ESCAPE}|{_UNSAFE}"), normalized).otherwise(part)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` path segments without traversing above the root."""

    def apply_segment(stack: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", stack)
            .when(
                segment == "..",
                F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(1))),
            )
            .otherwise(F.array_append(stack, segment))
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    resolved = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return F.when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)


def _prefilter_referenced_responses(
    responses: DataFrame, matched_revisits: DataFrame
) -> DataFrame:
    """Drop most unreferenced responses before the shuffle. Hashing keeps the join keys small."""
    key_hash = F.xxhash64("response").alias("hashed")
    referenced_hashes = materialize_and_broadcast_if_small(
        matched_revisits.select(key_hash).distinct()
    )
    return lookup_join(
        responses.select("*", key_hash), referenced_hashes, "hashed", "left_semi"
    ).drop("hashed")


def _deduplicate_responses(responses: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return one row per response, comparing payloads only for the few duplicate keys."""
    counts = timeline.dropna(subset="response").groupBy("response").count()
    duplicate_keys = materialize_and_broadcast_if_small(
        counts.where(F.col("count") > 1).select("response")
    )
    duplicates = lookup_join(
        responses, duplicate_keys, "response", "left_semi"
    ).groupBy("response")
    return lookup_join(responses, duplicate_keys, "response", "left_anti").union(
        duplicates.agg(F.max("stored"))
    )


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: header["name"] == name)["value"]


def _validators_match(stored_headers: Column, revisit_headers: Column) -> Column:
    """Check whether the revisit's cache validators match those of the stored response.

    ETags take precedence if both have one: a strong revisit ETag requires an exact match, while a
    weak one matches either form. Otherwise Last-Modified must be equal, unless the revisit has no
    validators at all.
    """
    old_etag, new_etag = (
        F.get(_get_header_values(headers, "etag"), 0)
        for headers in (stored_headers, revisit_headers)
    )
    old_date, new_date = (
        F.get(_get_header_values(headers, "last-modified"), 0)
        for headers in (stored_headers, revisit_headers)
    )
    etags_match = (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag))
    return F.coalesce(
        etags_match, new_date == old_date, new_etag.isNull() & new_date.isNull()
    )


def _drop_hop_by_hop_headers(headers: Column, *extra_names: str) -> Column:
    connection_options = F.split(
        F.lower(F.array_join(_get_header_values(headers, "connection"), ",")),
        r"\s*,\s*",
    )
    return _drop_headers(
        headers, F.concat(connection_options, F.lit([*HOP_BY_HOP, *extra_names]))
    )


def _drop_headers(headers: Column, names: Column) -> Column:
    return let(
        names,
        lambda excluded: F.filter(
            headers, lambda header: ~F.array_contains(excluded, header["name"])
        ),
    )


def _merge_revisit_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Upsert the permitted revisit headers into the stored headers by name."""
    return let(
        _drop_hop_by_hop_headers(revisit_headers, *PAYLOAD_FIELDS),
        lambda updates: F.concat(
            _drop_headers(_drop_hop_by_hop_headers(stored_headers), updates["name"]),
            updates,
        ),
    )
