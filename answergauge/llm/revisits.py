"""Resolve a crawl's "not modified" revisit records to their original content.

When a server returns 304, a crawler archives a revisit record without a body. The body comes from the latest
earlier full response for the same canonical URL, provided the validators match; the revisit's headers
then replace the stored ones, as in an HTTP cache (RFC 9111, sections 3.2 and 4.3.4).

The as-of join avoids generating candidate pairs. Responses and revisits are sorted together, without bodies,
into equal-sized range partitions, so one URL may span many tasks. The running count of responses then
identifies the latest response before each revisit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answergauge.llm.tables import salted_join, materialize
from answergauge.llm.urls import canonical_url
from answergauge.operators.ranking import with_running_aggregate

# Headers that a revisit must not overwrite: hop-by-hop headers and those that describe the stored body.
CONNECTION_HEADERS = (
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
BODY_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_IS_FULL_RESPONSE = "record_type = 'response' and status = 200 and payload is not null and is_truncated is not true"
_IS_REVISIT = (
    "(record_type = 'revisit' and profile rlike '/server-not-modified>?$')"
    " or (record_type in ('response', 'revisit') and status = 304)"
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each not-modified record in ``records``, which has the schema of ``warc.parse_archives``.

    Returns one row per revisit with its ``record_id``, ``url``, ``canonical_url`` and ``captured_at``; the
    ``original_id`` and ``original_at`` of the latest full response strictly before it; and an ``outcome``:

    - ``resolved``: the ETags match or, if either side has none, the Last-Modified dates do;
    - ``unverified``: the two sides have no validator in common;
    - ``validator_mismatch``: the server confirmed a different version. There is no fallback to older responses;
    - ``no_earlier_response``: none was found, or the revisit's own URL or timestamp is null or unparseable.

    In the first two cases ``headers`` and ``payload`` are those of the restored response; otherwise they
    are null. Timestamp ties between responses are broken by the greatest record id, then by content hash.
    Duplicate revisits each produce a row; duplicate responses do not add rows.
    """
    captures = materialize(
        records.where(f"({_IS_FULL_RESPONSE}) or {_IS_REVISIT}").select(
            "record_id",
            "url",
            canonical_url(F.col("url")).alias("canonical_url"),
            "captured_at",
            F.expr(
                "filter(coalesce(headers, array()), header -> header.name is not null) as headers"
            ),
            F.expr(f"if({_IS_FULL_RESPONSE}, payload, null) as payload"),
            F.expr(f"if({_IS_FULL_RESPONSE}, 1L, 0L) as is_full"),
            F.xxhash64("headers", "payload").alias("content_hash"),
        ),
        "row",
    )
    revisits = captures.where("is_full = 0").drop("payload", "is_full", "content_hash")
    linked_revisits = materialize(
        revisits.join(_find_preceding_responses(captures), "row", "left")
    )
    originals = captures.where("is_full = 1").selectExpr(
        "row as original_row",
        "struct(record_id, captured_at, headers, payload) as original",
    )
    joined = salted_join(
        linked_revisits, originals, "original_row", "row", "left"
    ).withColumn("outcome", _resolution_status())
    is_restored = F.col("outcome").isin("resolved", "unverified")
    return joined.select(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        "outcome",
        F.col("original.record_id").alias("original_id"),
        F.col("original.captured_at").alias("original_at"),
        F.when(
            is_restored, _merge_headers(F.col("original.headers"), F.col("headers"))
        ).alias("headers"),
        F.when(is_restored, F.col("original.payload")).alias("payload"),
    )


def _find_preceding_responses(captures: DataFrame) -> DataFrame:
    """Map each revisit's ``row`` to the ``original_row`` of its latest earlier response, dropping unmatched ones."""
    sort_keys = [
        "canonical_url",
        "captured_at",
        "is_full",
        "record_id",
        "content_hash",
        "row",
    ]
    valid_df = captures.select(*sort_keys).dropna(
        subset=["canonical_url", "captured_at"]
    )
    running_counts = with_running_aggregate(
        valid_df, sort_keys, "sum", "is_full", "n_responses"
    )
    timeline = materialize(
        running_counts.selectExpr(
            "row", "is_full", "struct(n_responses, canonical_url) as version"
        )
    )
    responses = timeline.where("is_full = 1").selectExpr(
        "version", "row as original_row"
    )
    return salted_join(
        timeline.where("is_full = 0"), responses, "version", "row"
    ).select("row", "original_row")


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _resolution_status() -> Column:
    def get_header_pair(name: str) -> list[Column]:
        first_values = [
            F.get(_get_header_values(F.col(column), name), 0)
            for column in ("original.headers", "headers")
        ]
        return [F.nullif(F.trim(value), F.lit("")) for value in first_values]

    (old_etag, new_etag), (old_date, new_date) = get_header_pair(
        "etag"
    ), get_header_pair("last-modified")
    # A strong ETag requires an exact match. A weak ETag also matches its strong form.
    etags_match = (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag))
    validators_match = F.coalesce(etags_match, new_date == old_date)
    return (
        F.when(F.col("original_row").isNull(), "no_earlier_response")
        .when(validators_match, "resolved")
        .when(validators_match.isNull(), "unverified")
        .otherwise("validator_mismatch")
    )


def _merge_headers(old: Column, new: Column) -> Column:
    """Upsert the revisit's updatable headers into the old headers, replacing all values for each name."""
    connection_options = F.split(
        F.lower(F.array_join(_get_header_values(new, "connection"), ",")), r"\s*,\s*"
    )

    def is_updatable(header: Column) -> Column:
        name = F.lower(header["name"])
        return ~name.isin(*CONNECTION_HEADERS, *BODY_HEADERS) & ~F.array_contains(
            connection_options, name
        )

    def apply_updates(updates: Column) -> Column:
        def has_no_update(header: Column) -> Column:
            return ~F.exists(
                updates,
                lambda update: F.lower(update["name"]) == F.lower(header["name"]),
            )

        return F.concat(F.filter(old, has_no_update), updates)

    # Pass the updates as a lambda argument so they are evaluated once per row instead of once per old header.
    return F.transform(F.array(F.filter(new, is_updatable)), apply_updates)[0]
