"""Resolving not-modified web captures to the responses they confirm.

A crawler that gets "304 Not Modified" stores a revisit without a body. The
content is that of the latest earlier full response for the same canonical URL,
provided their validators agree. Captures are sorted across tasks by URL and
time, so one URL's captures, however many, spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelyard.llm.common import written

#: Header fields that a 304 response may bring up to date.
UPDATED_BY_304 = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """A key under which spellings of one address meet.

    Drops scheme, ``www.``, default port, fragment, ``utm_`` parameters and a
    closing slash, lower-cases the host and sorts the other parameters.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^(?i)https?://(www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.sort_array(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~p.startswith("utm_")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _validators_agree(old: Column, new: Column) -> Column:
    """Entity tags decide if both have one (weak tags compare by value), else modification dates; else null."""
    def tag(h: Column) -> Column:
        return F.regexp_replace(h["etag"], "^W/", "")

    return F.coalesce(tag(old) == tag(new), old["last-modified"] == new["last-modified"])


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per not-modified capture, with the content it stands for.

    ``captures`` has ``record_id`` (unique), ``url``, ``captured_at``, ``status``,
    ``headers`` (map of lower-case names) and ``body``. Status 200 with a body is a
    full response; status 304 is a revisit; other rows are ignored. "Earlier" is by
    time, then by ``record_id``.

    Columns: ``record_id``, ``url``, ``captured_at``, ``source_id`` (the response), ``outcome``,
    ``headers`` and ``body``. ``outcome`` is ``resolved``, ``unvalidated`` (resolved, but the two
    share no validator), ``changed`` (validators differ) or ``missing`` (no earlier
    response, or no URL or time). The last two have no source, body, or merged headers.
    Merged headers are the response's, with the fields a 304 may update taken from the revisit.
    """
    n = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    full = (F.col("status") == 200) & F.col("body").isNotNull()
    headers = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    slim = captures.where(full | (F.col("status") == 304)).select(
        "record_id", "url", "captured_at", headers.alias("headers"), canonical_url(F.col("url")).alias("key"), full.alias("full"))
    known = slim.where("key is not null and captured_at is not null")
    ranged = written(known.repartitionByRange(n, "key", "captured_at", "record_id")
                     .withColumn("part", F.spark_partition_id()), "captures")

    response = F.when(F.col("full"), F.struct(F.col("record_id").alias("source_id"), F.col("headers").alias("sent")))
    earlier = Window.partitionBy("key", "part").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    here = ranged.withColumn("source", F.last(response, ignorenulls=True).over(earlier)).where(~F.col("full"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("key", "part").agg(F.max_by(response, F.when(F.col("full"), F.struct("captured_at", "record_id")))
                                                 .alias("latest"))
               .select("key", "part", F.last("latest", ignorenulls=True).over(before).alias("carried")).where("carried is not null"))
    found = here.join(carried, ["key", "part"], "left").withColumn("source", F.coalesce("source", "carried"))

    agree = _validators_agree(F.col("source.sent"), F.col("headers"))
    outcome = (F.when(F.col("source").isNull(), "missing").when(agree, "resolved").when(~agree, "changed").otherwise("unvalidated"))
    fresh = F.map_filter("headers", lambda k, _: k.isin(*UPDATED_BY_304))
    merged = F.map_concat(F.map_filter("source.sent", lambda k, _: ~F.map_contains_key(fresh, k)), fresh)
    usable = F.col("outcome").isin("resolved", "unvalidated")
    judged = (found.withColumn("outcome", outcome)
              .select("record_id", "url", "captured_at", F.when(usable, F.col("source.source_id")).alias("source_id"), "outcome",
                      F.when(usable, merged).alias("headers")))
    lost = slim.where("(key is null or captured_at is null) and not full").select(
        "record_id", "url", "captured_at", F.lit(None).cast(slim.schema["record_id"].dataType).alias("source_id"),
        F.lit("missing").alias("outcome"), F.lit(None).cast("map<string,string>").alias("headers"))
    bodies = captures.where(full).select(F.col("record_id").alias("source_id"), "body")
    return judged.union(lost).join(bodies, "source_id", "left").select(
        "record_id", "url", "captured_at", "source_id", "outcome", "headers", "body")
