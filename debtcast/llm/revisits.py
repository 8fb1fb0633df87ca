"""Resolving "not modified" revisits of web captures to the response they stand for.

A revisit record holds only the headers of a 304 answer. Its content is that of the
latest earlier full response for the same canonical URL, if the validators agree. The
search is an as-of join in two levels: inside an hour of one URL by a running
window, across hours by one over a row per hour, so that a URL captured all the
time does not meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the 304 message itself or its transfer; the stored ones stay.
KEPT_FROM_RESPONSE = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
]
TRACKING = r"^(?:utm_[^=]*|gclid|fbclid|ref)(?:=|$)"


def canonical_url(url: Column) -> Column:
    """Lower-case scheme-less host without www and default port, path without a last slash, sorted query without tracking fields."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "(?i)^https?://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    fields = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda f: (f != "") & ~f.rlike(TRACKING))
    return F.concat(host, path, F.when(F.size(fields) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(fields), "&"))).otherwise(""))


def lower_names(headers: Column) -> Column:
    """Headers by lower-case name; of repeated names the last value counts."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e.key).alias("key"), e.value.alias("value")))
    names = F.array_distinct(F.transform(pairs, lambda p: p.key))
    last = lambda n: F.element_at(F.filter(pairs, lambda p: p.key == n), -1)
    return F.coalesce(F.map_from_entries(F.transform(names, last)), F.create_map().cast("map<string,string>"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit with the response it stands for.

    ``records`` needs record_id, url, captured_at, kind ('response' or 'revisit'), headers (map)
    and body; other columns are ignored. Returns one row per revisit: record_id, canonical,
    captured_at, outcome, response_id, headers, body. The outcome is 'resolved';
    'changed' where both have an ETag (compared weakly), or else both a Last-Modified, and they differ;
    'unchecked' where no validator is in both; 'no response' without an earlier one. Only resolved and
    unchecked revisits get a body and merged headers: the response's, updated by the revisit's except
    those in ``KEPT_FROM_RESPONSE``. Records without URL or time stand alone. Of records at one time,
    the smaller record_id is the earlier; repeated rows are resolved each.
    """
    rows = records.where("kind in ('response', 'revisit')").select(
        "record_id", canonical_url(F.col("url")).alias("canonical"), "captured_at", "kind", lower_names(F.col("headers")).alias("headers")
    )
    rows = rows.withColumn("hour", F.date_trunc("hour", "captured_at"))
    usable = (F.col("kind") == "response") & F.col("canonical").isNotNull() & F.col("captured_at").isNotNull()
    full = F.when(usable, F.struct("captured_at", F.col("record_id").alias("response_id"), F.col("headers").alias("stored")))
    within = Window.partitionBy("canonical", "hour").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("canonical").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    near = rows.withColumn("full", F.last(full, ignorenulls=True).over(within)).where("kind = 'revisit'")
    hourly = rows.groupBy("canonical", "hour").agg(F.max_by(full, F.when(usable, F.struct("captured_at", "record_id"))).alias("final"))
    hourly = hourly.select("canonical", "hour", F.last("final", ignorenulls=True).over(across).alias("before"))
    found = near.join(hourly, ["canonical", "hour"], "left").withColumn("full", F.coalesce("full", "before"))

    stored, new = F.col("full.stored"), F.col("headers")
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    both = lambda name: stored[name].isNotNull() & new[name].isNotNull()
    outcome = (
        F.when(F.col("full").isNull(), "no response")
        .when(both("etag"), F.when(tag(stored) == tag(new), "resolved").otherwise("changed"))
        .when(both("last-modified"), F.when(stored["last-modified"] == new["last-modified"], "resolved").otherwise("changed"))
        .otherwise("unchecked")
    )
    updates = F.map_filter(new, lambda k, _: ~k.isin(KEPT_FROM_RESPONSE))
    merged = F.map_concat(F.map_filter(stored, lambda k, _: ~F.map_contains_key(updates, k)), updates)
    good = F.col("outcome").isin("resolved", "unchecked")
    found = found.withColumn("outcome", outcome).select(
        "record_id", "canonical", "captured_at", "outcome", F.when(good, F.col("full.response_id")).alias("response_id"), F.when(good, merged).alias("headers")
    )
    bodies = records.where("kind = 'response' and record_id is not null").select(F.col("record_id").alias("response_id"), "body")
    return found.join(bodies.dropDuplicates(["response_id"]), "response_id", "left").select(
        "record_id", "canonical", "captured_at", "outcome", "response_id", "headers", "body"
    )
