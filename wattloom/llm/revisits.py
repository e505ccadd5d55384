"""Resolve "not modified" revisit records in a web crawl to their original responses.

When a server returns 304, the crawler stores a revisit record without a payload. It resolves to the latest prior full
response for the same URL, provided that the validators match, merged with the headers that the 304 may update.

Matching uses headers only. Payloads are read in a second pass, and only those that a revisit needs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    left,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    unix_seconds,
    upper,
    url_decode,
    when,
    xxhash64,
)

from wattloom.functions.arrays import let
from wattloom.llm.warc import get_header
from wattloom.operators.joins import broadcast_if_small, salted_lookup
from wattloom.session import discard, stage

# Headers that a 304 may not update (RFC 9111, 3.2): those describing the stored payload, and hop-by-hop headers.
_PROTECTED_HEADERS = (
    "content-length",
    "content-encoding",
    "content-range",
    "content-type",
    "content-md5",
    "transfer-encoding",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)

# Tracking query parameters, which do not affect which page is served.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|fbclid|gclid)(=|$)"

# Percent-encoded unreserved characters: "-", ".", digits, letters, "_" and "~".
_UNRESERVED_ESCAPE = "(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"

# Skew limits: the time slice of one URL sorted by a single task, and the target revisits per payload replica.
SLICE_SECONDS = 600
_REVISITS_PER_BODY = 256


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes (RFC 3986, 6.2.2)."""

    def normalize_escape(part: Column) -> Column:
        escape = left(part, lit(3))
        suffix = substr(part, lit(4))
        return (
            when(escape.rlike(_UNRESERVED_ESCAPE), concat(url_decode(escape), suffix))
            .when(escape.rlike(r"^%\p{XDigit}{2}"), concat(upper(escape), suffix))
            .otherwise(part)
        )

    return when(
        text.contains("%"),
        array_join(transform(split(text, "(?=%)"), normalize_escape), ""),
    ).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` in a path that starts with a slash (RFC 3986, 5.2.4)."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_path = when(segment == "/..", regexp_replace(acc, r"/[^/]*+\z", ""))
        return parent_path.when(segment == "/.", acc).otherwise(concat(acc, segment))

    segments = regexp_extract_all(
        regexp_replace(path, r"/\.\.?\z", "$0/"), lit("/[^/]*"), 0
    )
    return (
        when(path.contains("/."), aggregate(segments, lit(""), apply_segment))
        .when(path == "", "/")
        .otherwise(path)
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it lacks a scheme or host.

    Scheme and host are lowercased, and an empty path becomes ``/``. Userinfo, default port, fragment and tracking
    parameters are dropped, and the other parameters are sorted. Percent-encoding is normalized, and ``.`` and ``..``
    are resolved.
    """
    pattern = r"^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#@]+)([^?#]*)\??([^#]*)"
    scheme, host, path, query = (
        regexp_extract(trim(url), pattern, group) for group in (1, 2, 3, 4)
    )
    origin = regexp_replace(
        lower(concat(scheme, host)), r"^(?:(http://.*):80|(https://.*):443)$", "$1$2"
    )
    path = let(let(path, _normalize_percent_encoding), _remove_dot_segments)
    query = let(query, _normalize_percent_encoding)
    filtered_params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    sorted_query = nullif(array_join(sort_array(filtered_params), "&"), lit(""))
    return concat(nullif(origin, lit("")), concat_ws("?", path, sorted_query))


def _is_full_response() -> Column:
    return (col("warc_type") == "response") & (col("status") == 200) & ~col("truncated")


def _find_latest_prior_responses(metadata: DataFrame, slice_seconds: int) -> DataFrame:
    """Find the ``response_key`` of the latest prior full response for each revisited ``visit`` (URL and timestamp).

    This as-of join searches within a time slice, then falls back to the latest response in the URL's earlier slices.
    Slicing avoids skew by spreading a frequently fetched URL across many tasks.
    """
    response = when(_is_full_response(), struct("warc_date", "record_id", "record_key"))
    visits = (
        metadata.dropna(subset=["url", "warc_date"])
        .groupBy("url", "warc_date")
        .agg(
            F.max(response).alias("response"),
            bool_or(col("warc_type") == "revisit").alias("revisited"),
        )
        .withColumn("slice", floor(unix_seconds("warc_date") / slice_seconds))
    )
    slice_window = (
        Window.partitionBy("url", "slice")
        .orderBy("warc_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    url_window = (
        Window.partitionBy("url")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallbacks = visits.groupBy("url", "slice").agg(
        F.max(F.max("response")).over(url_window).alias("carried")
    )
    return (
        visits.withColumn("nearby", F.max("response").over(slice_window))
        .filter("revisited")
        .join(fallbacks, ["url", "slice"])
        .select(
            _visit_key().alias("visit"),
            coalesce("nearby", "carried").record_key.alias("response_key"),
        )
    )


def _visit_key() -> Column:
    return struct("url", "warc_date")


def _revisit_outcome() -> Column:
    """Return ``resolved`` or why a revisit cannot reuse its ``response``. ETag takes precedence over Last-Modified."""
    new_etag = col("etag")
    old_etag = col("response.etag")
    new_date = col("last_modified")
    old_date = col("response.last_modified")
    new_digest = lower("payload_digest")
    old_digest = lower("response.payload_digest")
    same_algorithm = substring_index(new_digest, ":", 1) == substring_index(
        old_digest, ":", 1
    )
    not_modified = coalesce(
        col("profile").endswith("/server-not-modified"),
        col("status") == 304,
        lit(False),
    )
    return (
        when(~not_modified, "other_profile")
        .when(col("url").isNull() | col("warc_date").isNull(), "no_url_or_date")
        .when(col("response").isNull(), "no_earlier_response")
        .when(col("refers_to") != col("response.record_id"), "refers_to_other_record")
        .when(same_algorithm & (new_digest != old_digest), "digest_differs")
        .when(new_etag == old_etag, "resolved")
        .when(new_etag != old_etag, "etag_differs")
        .when(new_date == old_date, "resolved")
        .when(new_date != old_date, "last_modified_differs")
        .when(new_etag.isNull() & new_date.isNull(), "resolved")
        .otherwise("validator_unknown")
    )


def merge_headers(stored: Column, incoming: Column) -> Column:
    """Upsert a 304's ``incoming`` headers into ``stored`` by name, keeping repeats and skipping protected headers."""
    hop_by_hop = split(
        lower(coalesce(get_header(incoming, "connection"), lit(""))), r"\s*,\s*"
    )
    protected = concat(lit(list(_PROTECTED_HEADERS)), hop_by_hop)
    updates = F.filter(
        incoming, lambda header: ~array_contains(protected, lower(header["name"]))
    )

    def apply_updates(new: Column) -> Column:
        replaced = transform(new, lambda header: lower(header["name"]))
        return concat(
            F.filter(
                stored, lambda header: ~array_contains(replaced, lower(header["name"]))
            ),
            new,
        )

    return let(updates, apply_updates)


def _with_payloads(outcomes: DataFrame, records: DataFrame) -> DataFrame:
    """Join the payload for each ``response_key``, salting hot keys to spread them across tasks."""
    num_salts = ceil(count("*") / _REVISITS_PER_BODY).alias("copies")
    salt_counts = broadcast_if_small(
        stage(
            outcomes.dropna(subset="response_key")
            .groupBy("response_key")
            .agg(num_salts)
        )
    )
    payloads = (
        records.select(col("record_key").alias("response_key"), "payload")
        .join(salt_counts, "response_key")
        .select(
            "response_key",
            explode(sequence(lit(0), col("copies") - 1)).alias("copy"),
            "payload",
        )
        .dropDuplicates(["response_key", "copy"])
    )
    resolved = (
        outcomes.join(salt_counts, "response_key")
        .withColumn("copy", pmod(xxhash64("record_key"), "copies"))
        .join(payloads, ["response_key", "copy"])
    )
    return resolved.unionByName(
        outcomes.filter(col("response_key").isNull()), allowMissingColumns=True
    )


def resolve_revisits(
    records: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Return one row per revisit in ``records``, which must have the output schema of ``warc.parse_records``.

    Each row has the revisit's ``record_id``, canonical ``url``, ``warc_date`` and ``outcome``, plus the ``response_id``
    and ``response_date`` of the latest complete 200 response strictly before it. Timestamp ties are broken by the
    highest id. If the outcome is ``resolved``, ``http_headers`` and ``payload`` describe the page as of the revisit;
    otherwise they are null, with no fallback to an older response. The other outcomes are:

    - ``other_profile``: the profile is not "server not modified", or it is missing and the status is not 304.
    - ``no_url_or_date`` and ``no_earlier_response``.
    - ``refers_to_other_record``, ``digest_differs``, ``etag_differs`` and ``last_modified_differs``.
    - ``validator_unknown``: the response has none of the 304's validators. A 304 without validators is trusted.

    Duplicate revisits each produce a row, while duplicate responses count once. Other records and columns are ignored,
    and input without revisits returns an empty result.
    """
    is_revisit = col("warc_type") == "revisit"
    shared_cols = (
        "record_id",
        "warc_date",
        "payload_digest",
        "etag",
        "last_modified",
        "http_headers",
    )
    metadata = stage(
        records.filter(is_revisit | _is_full_response())
        .withColumn("url", canonical_url(col("target_uri")))
        .withColumn(
            "etag", regexp_replace(get_header("http_headers", "etag"), "^W/", "")
        )
        .withColumn("last_modified", get_header("http_headers", "last-modified"))
        .select(
            "record_key",
            "url",
            "warc_type",
            "status",
            "truncated",
            "profile",
            "refers_to",
            *shared_cols,
        )
    )
    responses = (
        metadata.filter(~is_revisit)
        .select("record_key", struct(*shared_cols))
        .toDF("response_key", "response")
    )
    revisits = (
        metadata.filter(is_revisit)
        .groupBy(metadata.columns)
        .agg(count("*").alias("repeats"))
    )
    prior_responses = _find_latest_prior_responses(metadata, slice_seconds)
    with_keys = stage(
        salted_lookup(
            revisits.withColumn("visit", _visit_key()),
            prior_responses,
            "visit",
            "record_key",
        )
    )
    with_responses = salted_lookup(
        with_keys,
        responses.dropDuplicates(["response_key"]),
        "response_key",
        "record_key",
    )

    is_resolved = col("outcome") == "resolved"
    outcomes = with_responses.withColumn("outcome", _revisit_outcome()).select(
        "record_key",
        "repeats",
        when(is_resolved, col("response_key")).alias("response_key"),
        "record_id",
        "url",
        "warc_date",
        "outcome",
        col("response.record_id").alias("response_id"),
        col("response.warc_date").alias("response_date"),
        when(
            is_resolved,
            merge_headers(col("response.http_headers"), col("http_headers")),
        ).alias("http_headers"),
    )
    outcomes = stage(outcomes)
    discard(metadata)
    discard(with_keys)
    return (
        _with_payloads(outcomes, records)
        .withColumn("repeats", explode(sequence(lit(1), "repeats")))
        .drop("record_key", "repeats", "response_key", "copies", "copy")
    )
