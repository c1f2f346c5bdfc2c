"""Resolve "304 Not Modified" revisits in a web archive to their original content.

When a server reports that a page is unchanged, the crawler stores only that response. The content
comes from the latest earlier full response for the same URL, provided both refer to the same
version. Validators and headers follow the HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwait.distributed.ordering import SLICE_COL, slice_in_order
from shelfwait.distributed.skew import salted_join
from shelfwait.llm.warc import (
    canonicalize_url,
    get_header,
    parse_header_fields,
    normalize_http_date,
)
from shelfwait.storage.scratch import materialize, workspace

# Headers that apply to a single connection and are never stored.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "upgrade",
)
# Headers that describe the stored payload, so a response without a body cannot update them.
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "trailer",
    "transfer-encoding",
)

RESOLVED = "resolved"
NO_EARLIER_RESPONSE = "no_earlier_response"
VALIDATOR_MISMATCH = "validator_mismatch"


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each not-modified revisit in the output of :func:`~shelfwait.llm.warc.parse_records`.

    A revisit is a ``revisit`` record with the server-not-modified profile, or any revisit or
    response with status 304. A full response has status 200 and is not truncated.

    Returns one row per revisit with ``record_id``, ``url``, ``canonical_url``, ``date``, the
    ``original_id`` and ``original_date`` of the latest full response strictly before it, and an
    ``outcome``:

    - ``resolved``: the row also has the merged ``headers`` and the original's ``payload``, with no
      size limit.
    - ``validator_mismatch``: the validators disagree. There is no fallback to older responses.
    - ``no_earlier_response``: no earlier full response exists, or the revisit has no URL or date.

    Ties on date are broken by the highest record id. Duplicate responses count once, while
    duplicate revisits each produce a row. Other columns are ignored. Empty input yields no rows.
    """
    warc_type = F.col("warc_type")
    status = F.col("status")
    is_full = (
        (warc_type == "response")
        & (status == 200)
        & ~F.col("truncated").eqNullSafe(True)
    )
    is_revisit = (warc_type == "revisit") & F.col("profile").contains(
        "server-not-modified"
    )
    is_revisit |= warc_type.isin("revisit", "response") & (status == 304)
    # Record ids may be missing or duplicated, so use the payload hash as the join key.
    payload_hash = F.unhex(F.sha2("payload", 256))
    captures = records.filter(is_full | is_revisit).select(
        canonicalize_url("url").alias("canonical_url"),
        "date",
        is_full.eqNullSafe(True).alias("is_full"),
        "record_id",
        "url",
        "http_head",
        "payload_digest",
        F.when(is_full, payload_hash).alias("content"),
    )
    with workspace(records.sparkSession, "captures") as materialize_temp:
        revisits = materialize(
            _classify_revisits(_asof_join_originals(materialize_temp(captures))),
            "revisits",
        )

    # Join the payloads last so they are shuffled only once.
    payloads = records.filter(is_full).select(payload_hash.alias("content"), "payload")
    return salted_join(
        revisits,
        payloads,
        "content",
        "left",
        spread_by=["record_id", "date"],
        any_match=True,
    ).drop("content")


def validators_match(revisit: Column, original: Column) -> Column:
    """Check whether two captures with ``http_head`` and ``payload_digest`` are the same version.

    Compares ETags if both have one; a strong revisit ETag does not match a weak original ETag.
    Otherwise compares Last-Modified dates. A revisit without validators matches the last stored
    response, but one whose validators are absent from the original does not. Payload digests that
    use the same algorithm must always be equal.
    """
    etag, original_etag = (
        get_header(capture["http_head"], "ETag") for capture in (revisit, original)
    )
    date, original_date = (
        get_header(capture["http_head"], "Last-Modified")
        for capture in (revisit, original)
    )
    same_etag = (etag == original_etag) | (etag == F.concat(F.lit("W/"), original_etag))
    same_date = (date == original_date) | (
        normalize_http_date(date) == normalize_http_date(original_date)
    )
    headers_match = F.coalesce(same_etag, same_date, etag.isNull() & date.isNull())

    digest, original_digest = (
        F.lower(capture["payload_digest"]) for capture in (revisit, original)
    )
    same_algorithm = F.substring_index(digest, ":", 1) == F.substring_index(
        original_digest, ":", 1
    )
    return headers_match & ~(same_algorithm & (digest != original_digest)).eqNullSafe(
        True
    )


def merge_headers(stored: Column, update: Column) -> Column:
    """Upsert non-payload ``update`` headers into ``stored`` by name, dropping hop-by-hop ones."""
    allowed_updates = F.filter(
        _drop_hop_by_hop_headers(update),
        lambda field: ~field["name"].isin(*PAYLOAD_HEADERS),
    )

    def upsert_headers(headers: Column) -> Column:
        updated_names = headers["name"]
        unchanged = F.filter(
            _drop_hop_by_hop_headers(stored),
            lambda field: ~F.array_contains(updated_names, field["name"]),
        )
        return F.concat(unchanged, headers)

    return F.transform(F.array(allowed_updates), upsert_headers)[0]


def _drop_hop_by_hop_headers(headers: Column) -> Column:
    """Remove hop-by-hop headers, including any listed in the ``Connection`` header."""
    connection_values = F.filter(headers, lambda field: field["name"] == "connection")[
        "value"
    ]
    listed_names = F.split(F.lower(F.array_join(connection_values, ",")), r"\s*,\s*")

    def drop_headers(names: Column) -> Column:
        return F.filter(headers, lambda field: ~F.array_contains(names, field["name"]))

    # Wrap the names in a single-element array so they are evaluated once rather than per header.
    return F.transform(
        F.array(F.concat(F.lit(list(HOP_BY_HOP_HEADERS)), listed_names)), drop_headers
    )[0]


def _asof_join_originals(captures: DataFrame) -> DataFrame:
    """Match each revisit to its ``original`` with an as-of join that tolerates skewed URLs.

    Captures are sorted and split into equal-sized slices. Each revisit searches backward in its own
    slice, then falls back to the latest full response for its URL from an earlier slice.
    """
    sort_columns = ["date", "is_full", "record_id", "content", "http_head"]
    sliced = slice_in_order(captures, "canonical_url", *sort_columns[:3])
    is_candidate = (
        F.col("is_full")
        & F.col("canonical_url").isNotNull()
        & F.col("date").isNotNull()
    )
    response = F.when(
        is_candidate, F.struct("canonical_url", *sort_columns, "payload_digest")
    )

    # One row per slice, holding the last response across all preceding slices.
    preceding_window = Window.orderBy(SLICE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_responses = (
        sliced.groupBy(SLICE_COL)
        .agg(F.max(response).alias("last"))
        .select(SLICE_COL, F.max("last").over(preceding_window).alias("carried"))
    )
    slice_window = Window.partitionBy("canonical_url", SLICE_COL).orderBy(*sort_columns)
    fallback = F.when(
        F.col("carried.canonical_url") == F.col("canonical_url"), F.col("carried")
    )
    return (
        sliced.withColumn("original", F.max(response).over(slice_window))
        .filter("NOT is_full")
        .join(F.broadcast(preceding_responses), SLICE_COL)
        .withColumn("original", F.coalesce("original", fallback))
    )


def _classify_revisits(revisits: DataFrame) -> DataFrame:
    original = F.col("original")
    outcome = (
        F.when(original.isNull(), NO_EARLIER_RESPONSE)
        .when(
            validators_match(F.struct("http_head", "payload_digest"), original),
            RESOLVED,
        )
        .otherwise(VALIDATOR_MISMATCH)
    )
    is_resolved = F.col("outcome") == RESOLVED
    classified = revisits.withColumns(
        {
            "outcome": outcome,
            "stored": parse_header_fields("original.http_head"),
            "update": parse_header_fields("http_head"),
        }
    )
    return classified.select(
        "record_id",
        "url",
        "canonical_url",
        "date",
        original["record_id"].alias("original_id"),
        original["date"].alias("original_date"),
        "outcome",
        F.when(is_resolved, merge_headers(F.col("stored"), F.col("update"))).alias(
            "headers"
        ),
        F.when(is_resolved, original["content"]).alias("content"),
    )
