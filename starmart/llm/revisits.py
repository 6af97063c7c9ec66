"""Resolution of WARC revisit records that stand for a "304 Not Modified" answer.

Such a record holds headers but no content. Its content is that of the latest
earlier full response for the same canonical URL, if the validators agree: the
entity tags, compared weakly, or else the modification dates. Full responses have
status 200; partial answers, redirects and errors are passed over. The stored headers
are then updated from the revisit, except for those that describe the connection
or the content itself.

The as-of join runs in slots of time, so that a URL captured without end is spread
over many tasks: within a slot by a window, across slots by the last response of
each. Content never moves; only its record's id is returned.

Defined results: a response whose headers lack a status line counts as full. A revisit without an earlier response is ``missing``; with other
validators ``changed``; with none to compare, or equal ones, ``resolved``. Records
without URL or time are ``missing``. Among responses of one instant the largest
record id counts as latest, and a response at the revisit's own instant as earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 6 * 3600
# Header fields that a "not modified" answer must not change in a stored response.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection",
    "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.``, default port or scheme; path (``/`` if empty) and query; no fragment."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^(?i)https?://", "")
    host = F.lower(F.regexp_extract(bare, "^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, "^www\\d*\\.", ""), ":(80|443)$", "")
    rest = F.regexp_replace(bare, "^[^/?]*", "")
    return F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def header_fields(block: str) -> Column:
    """The fields of a header block as an array of (name, value); names in lower case, status line dropped."""
    return F.expr(
        f"transform(filter(split(coalesce({block}, ''), '\\r?\\n'), l -> l RLIKE '^[^\\\\s:]+:'), "
        "l -> struct(lower(substring_index(l, ':', 1)) AS name, trim(substr(l, instr(l, ':') + 1)) AS value))"
    )


def _field(fields: str, name: str) -> Column:
    return F.expr(f"get(filter({fields}, f -> f.name = '{name}'), 0).value")


def is_full(block: str) -> Column:
    """Whether a response's header block announces the whole content: status 200, or no status line."""
    return F.regexp_extract(F.coalesce(F.col(block), F.lit("")), r"^\s*HTTP/\S+\s+(\d+)", 1).isin("200", "")


def resolve(captures: DataFrame) -> DataFrame:
    """Resolve every revisit among ``captures``.

    Reads ``record_id``, ``record_type`` (``response`` or ``revisit``), ``target_uri``,
    ``captured_at`` and ``http_headers`` (a header block). Returns one row per revisit:
    ``record_id``, ``url``, ``status``, ``response_id`` and the merged ``http_headers``.
    """
    rows = captures.where((F.col("record_type") == "revisit") | ((F.col("record_type") == "response") & is_full("http_headers"))).select(
        "record_id",
        F.col("record_type").eqNullSafe("response").alias("full"),
        canonical_url(F.col("target_uri")).alias("url"),
        F.unix_micros("captured_at").alias("at"),
        header_fields("http_headers").alias("fields"),
    )
    known = rows.where("url IS NOT NULL AND at IS NOT NULL").withColumn("slot", F.floor(F.col("at") / (SLOT_SECONDS * 1_000_000)))
    response = F.when(F.col("full"), F.struct("at", "record_id", "fields"))
    order = Window.partitionBy("url", "slot").orderBy("at", F.desc("full"), "record_id")
    within = known.withColumn("base", F.last(response, ignorenulls=True).over(order)).where("NOT full")

    # One row per URL and slot: the last response of any earlier slot.
    ends = known.groupBy("url", "slot").agg(F.max(F.when(F.col("full"), F.struct("at", "record_id"))).alias("last"))
    before = Window.partitionBy("url").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("url", "slot", F.last("last", ignorenulls=True).over(before).alias("carried")).where("carried IS NOT NULL")
    open_rows = within.where("base IS NULL").drop("base").join(carried, ["url", "slot"], "left")
    stored = known.where("full").select(F.col("record_id").alias("_id"), F.col("url").alias("_url"), F.col("at").alias("_at"), F.col("fields").alias("_fields"))
    found = open_rows.join(
        stored.dropDuplicates(["_url", "_at", "_id"]),
        (F.col("url") == F.col("_url")) & (F.col("carried.at") == F.col("_at")) & F.col("carried.record_id").eqNullSafe(F.col("_id")),
        "left",
    )
    across = found.select("record_id", "url", "fields", F.when(F.col("_at").isNotNull(), F.struct(F.col("_at").alias("at"), F.col("_id").alias("record_id"), F.col("_fields").alias("fields"))).alias("base"))
    lost = rows.where("NOT full AND (url IS NULL OR at IS NULL)").select("record_id", "url", "fields", F.lit(None).cast(across.schema["base"].dataType).alias("base"))
    return _merged(within.where("base IS NOT NULL").select("record_id", "url", "fields", "base").union(across).union(lost))


def _merged(rows: DataFrame) -> DataFrame:
    rows = rows.select("record_id", "url", "fields", F.col("base.record_id").alias("response_id"), F.col("base.fields").alias("stored"), F.col("base").isNotNull().alias("any"))
    tag = lambda fields: F.regexp_replace(_field(fields, "etag"), "^W/", "")
    same = F.coalesce(tag("fields") == tag("stored"), _field("fields", "last-modified") == _field("stored", "last-modified"), F.lit(True))
    status = F.when(~F.col("any"), "missing").when(same, "resolved").otherwise("changed")
    fixed = ", ".join(f"'{name}'" for name in FIXED_HEADERS)
    rows = rows.withColumn("status", status).withColumn("newer", F.expr(f"filter(fields, f -> f.name NOT IN ({fixed}))"))
    merged = F.expr("concat(filter(stored, s -> NOT exists(newer, n -> n.name = s.name)), newer)")
    text = F.array_join(F.transform(merged, lambda f: F.concat(f["name"], F.lit(": "), f["value"])), "\r\n")
    resolved = F.col("status") == "resolved"
    return rows.select("record_id", "url", "status", F.when(resolved, F.col("response_id")).alias("response_id"), F.when(resolved, text).alias("http_headers"))
