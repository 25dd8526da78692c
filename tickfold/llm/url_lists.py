"""Check captured URLs against lists as they stood when each page was fetched.

Lists change: entries are added and removed on known dates.  Each entry becomes
intervals of validity, and every capture is joined to the intervals that hold its
fetch time.  An entry names a domain (``example.com``, which covers its
subdomains) or a path below one (``example.com/ads``, which covers what lies
below it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.functions.joins import bounded_broadcast
from tickfold.llm.frames import free_names, quoted, without


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL or list entry: no scheme, user, port, query or
    fragment; the host lower-cased and without a dot at its end."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"^([A-Za-z][A-Za-z0-9+.-]*:)?//", ""), r"[?#].*$", "")
    host = F.lower(F.regexp_replace(F.substring_index(bare, "/", 1), r"^.*@|\.?(:[0-9]*)?$", ""))
    path = F.regexp_replace(F.regexp_replace(bare, r"^[^/]*", ""), r"/+", "/")
    return host, F.regexp_replace(path, r"/$", "")


def covering_entries(url: Column) -> Column:
    """Every entry that would cover ``url``: its host and each parent domain,
    alone and with each start of the path."""
    host, path = url_parts(url)
    labels, steps = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    return F.when(host != "", F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals in which each entry stands on its list, from changes
    (list_name, entry, changed_at, listed): list_name, entry, valid_from,
    valid_until (excluded; null if still valid).

    Of changes at the same time, taking off wins.  Rows with a null are left out.
    """
    host, path = url_parts(F.col("entry"))
    changes = (entries.select("list_name", F.concat(host, path).alias("entry"), "changed_at", "listed").dropna().where("entry <> ''")
               .groupBy("list_name", "entry", "changed_at").agg(F.min("listed").alias("listed")))
    order = Window.partitionBy("list_name", "entry").orderBy("changed_at")
    return (changes.withColumn("valid_until", F.lead("changed_at").over(order)).where("listed")
            .select("list_name", "entry", F.col("changed_at").alias("valid_from"), "valid_until"))


def check_urls(captures: DataFrame, entries: DataFrame, *, url_column: str = "url", time_column: str = "fetched_at", lists_column: str = "lists") -> DataFrame:
    """``captures`` with the names of the lists that covered each URL when it was
    fetched, sorted; none for a null URL or time.

    A host with very many captures is no burden: equal (URL, time) pairs are
    looked up once, and the intervals go to the captures while they are few.  A
    column named like ``lists_column`` is replaced.
    """
    url, at = quoted(url_column), quoted(time_column)
    intervals = bounded_broadcast(validity(entries))
    asked = captures.select(url.alias("url"), at.alias("at")).dropna().distinct().withColumn("covering", F.explode(covering_entries(F.col("url"))))
    found = (asked.join(intervals, (F.col("covering") == F.col("entry")) & (F.col("at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("at") < F.col("valid_until"))))
             .groupBy("url", "at").agg(F.sort_array(F.collect_set("list_name")).alias("lists")))
    its_url, its_time, lists = free_names(captures, ["url", "at", "lists"])
    return (captures.join(found.toDF(its_url, its_time, lists), (url == F.col(its_url)) & (at == F.col(its_time)), "left")
            .select(*without(captures, [lists_column]), F.coalesce(F.col(lists), F.array().cast("array<string>")).alias(lists_column)))
