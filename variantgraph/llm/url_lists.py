"""Filter captures by the URL lists that were in force when they were fetched.

A list changes over time: entries are added and removed on certain days. Each entry's events become
intervals in which it was active, and a capture is held against the intervals that contain its day. A
page fetched before its host was listed, or after it was taken off, is not filtered.

An entry is a host, which covers its subdomains, or a host and a path, which covers all below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantgraph.session import written


def active_intervals(events: DataFrame) -> DataFrame:
    """``(list, entry, since, until)`` from events ``(list, entry, day, action)``; ``until`` is null while active.

    ``action`` is 'add' or 'remove'; on one day, 'remove' wins. Repeated events change nothing. Events
    with a null are left out. An entry has at most one event a day left when its days are put in
    order, so no group is larger than the history is long.
    """
    usable = events.where("list is not null and entry is not null and day is not null and action in ('add', 'remove')")
    entry = F.regexp_replace(F.lower("entry"), r"^[a-z]+://|/+$", "")
    days = usable.withColumn("entry", entry).groupBy("list", "entry", F.col("day").cast("date").alias("day")).agg(F.max("action").alias("action"))
    order = Window.partitionBy("list", "entry").orderBy("day")
    changes = days.withColumn("before", F.lag("action").over(order)).where("before is null or before <> action")
    spans = changes.withColumn("until", F.lead("day").over(order))
    return spans.where("action = 'add'").select("list", "entry", F.col("day").alias("since"), "until")


def url_entries(url: Column) -> Column:
    """Every entry that would cover a URL: its host, the hosts above it, and each path on the way."""
    host = F.lower(F.try_parse_url(url, F.lit("HOST")))
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    steps = F.filter(F.split(F.lower(F.try_parse_url(url, F.lit("PATH"))), "/"), lambda s: s != "")
    depths = F.when(F.size(steps) > 0, F.sequence(F.lit(1), F.size(steps))).otherwise(F.array().cast("array<int>"))
    paths = F.transform(depths, lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i), "/")))
    return F.when(host.isNotNull(), F.concat(hosts, F.coalesce(paths, F.array().cast("array<string>"))))


def listed_captures(captures: DataFrame, events: DataFrame, id_col: str = "page_id", url_col: str = "url", day_col: str = "fetched_on") -> DataFrame:
    """``(id_col, url_col, day_col, blocked, lists)`` for every capture.

    ``lists`` names, in order, the lists with an entry that covers the URL and was active on the day;
    ``blocked`` says whether there is any. A capture without a day or a readable URL is in no list.
    Repeated captures each get a result.
    """
    rows = written(
        captures.select(id_col, url_col, F.col(day_col).cast("date").alias(day_col)).withColumn("_row", F.monotonically_increasing_id()),
        "captures",
    )
    # Written, so Spark knows its size: it is sent to all tasks if small; if not, a host that many
    # captures share is split in the join.
    intervals = written(active_intervals(events), "list-intervals")
    covering = rows.where(F.col(day_col).isNotNull()).select("_row", F.col(day_col).alias("_day"), F.explode(url_entries(F.col(url_col))).alias("entry"))
    active = (F.col("_day") >= F.col("since")) & (F.col("until").isNull() | (F.col("_day") < F.col("until")))
    hits = covering.join(intervals, "entry").where(active).groupBy("_row").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    return rows.join(hits, "_row", "left").select(
        id_col, url_col, day_col, F.col("lists").isNotNull().alias("blocked"),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
    )
