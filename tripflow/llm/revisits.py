"""Not-modified captures resolved to the responses they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What a not-modified response may say anew about the stored one.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
SLICE_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """A URL without scheme, "www.", default port, fragment and last slash,
    with its host in lower case and its query's parts in order."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://(www\.)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Find the full response behind each not-modified capture.

    ``captures`` has record_id, url, captured_at (timestamp), status (int)
    and headers (map with lower-case names). Returns a row for each capture
    of status 304: (record_id, url, captured_at, refers_to, outcome, headers).

    ``refers_to`` is the latest earlier capture of status 200 with the same
    canonical URL; of several at one time, that with the greatest record_id.
    The outcome is "resolved"; "changed" where a validator (etag, or else
    last-modified) that both have differs; or "missing" where there is no
    such response, or no URL (missing or empty) or time to look it up by. Resolved captures have
    the response's headers, updated by the permitted ones of their own; the
    others keep theirs.

    A day of one URL is the most that one task sorts; the last response of
    each earlier day is carried over from a summary. Bodies are not moved.
    """
    response = F.struct("captured_at", "record_id", "headers")
    slim = captures.where("status in (200, 304)").select(
        "record_id",
        "url",
        "captured_at",
        "status",
        F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"),
        canonical_url(F.col("url")).alias("_key"),
        F.floor(F.unix_seconds(F.col("captured_at").cast("timestamp")) / SLICE_SECONDS).alias("_slice"),
    )
    full = slim.withColumn("_full", F.when((F.col("status") == 200) & F.col("captured_at").isNotNull(), response))
    days = full.groupBy("_key", "_slice").agg(F.max_by("_full", F.struct("_full.captured_at", "_full.record_id")).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    # At one time, responses come after the captures that they cannot explain.
    so_far = Window.partitionBy("_key", "_slice").orderBy("captured_at", "status_order", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        full.withColumn("status_order", F.when(F.col("status") == 304, 0).otherwise(1))
        .withColumn("_today", F.last("_full", ignorenulls=True).over(so_far))
        .where("status = 304")
        .join(carried, ["_key", "_slice"], "left")
        .withColumn("_found", F.when((F.col("_key") != "") & F.col("captured_at").isNotNull(), F.coalesce("_today", "_carried")))
    )
    mine, stored = F.col("headers"), F.col("_found.headers")
    same = F.coalesce(mine["etag"] == stored["etag"], mine["last-modified"] == stored["last-modified"], F.lit(True))
    outcome = F.when(F.col("_found").isNull(), "missing").when(same, "resolved").otherwise("changed")
    news = F.map_filter(mine, lambda name, _: name.isin(*PERMITTED_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.array_contains(F.map_keys(news), name)), news)
    return found.select(
        "record_id",
        "url",
        "captured_at",
        F.when(outcome != "missing", F.col("_found.record_id")).alias("refers_to"),
        outcome.alias("outcome"),
        F.when(outcome == "resolved", merged).otherwise(mine).alias("headers"),
    )
