"""URL lists over time.

Lists of hosts and paths change from day to day. Their dated entries become
validity intervals, and each capture is judged by the entries that were active
when it was fetched, so a later listing never rewrites the past.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.shared import free_name


def validity_intervals(changes: DataFrame) -> DataFrame:
    """When each entry was active: list, pattern, verdict, valid_from, valid_to
    (exclusive; null while active).

    ``changes`` has a row per dated change: list, pattern (a host, or a host
    with a path), verdict ("block" or "allow"; "remove" ends the entry) and
    changed_at. Of several changes at one moment, "remove" counts last and
    "block" before it. Rows without a pattern, verdict or date are left out.
    """
    of_entry = Window.partitionBy("list", "pattern").orderBy("changed_at", F.col("verdict") == "remove", F.col("verdict") == "block")
    dated = changes.select("list", F.lower("pattern").alias("pattern"), "verdict", "changed_at").dropna(subset=["pattern", "verdict", "changed_at"])
    following = dated.distinct().withColumn("valid_to", F.lead("changed_at").over(of_entry)).withColumnRenamed("changed_at", "valid_from")
    return following.where("verdict != 'remove' and (valid_to is null or valid_to > valid_from)")


def lookup_patterns(url: Column) -> Column:
    """Every pattern that covers the URL: its host and the domains above it,
    then the host with each leading part of the path."""
    bare = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^[^/]*", 0), r"^.*@|:[0-9]*$|\.+$", ""))
    labels, steps = F.split(host, r"\."), F.filter(F.split(F.regexp_extract(bare, r"/(.*)$", 1), "/"), lambda s: s != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(steps, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.array_distinct(F.concat(domains, F.transform(paths, F.lower)))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at and any other columns) with ``blocked``
    and the ``pattern`` and ``list`` that decided.

    The longest active pattern decides; of equal ones, block wins over allow.
    Captures without a URL or time, or that no active entry covers, are not
    blocked. Repeated captures are judged once and all returned. Columns named
    like the three added ones are replaced.
    """
    decision = free_name(captures, "decision")
    rest = [c for c in captures.columns if c.lower() not in {"blocked", "pattern", "list"}]
    looked_up = captures.select("url", "fetched_at").dropna().distinct().withColumn("pattern", F.explode(lookup_patterns(F.col("url"))))
    active = looked_up.join(validity_intervals(changes), "pattern").where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
    weight = F.struct(F.length("pattern").alias("n"), (F.col("verdict") == "block").alias("blocked"), F.col("pattern").alias("pattern"), F.col("list").alias("list"))
    decided = active.groupBy("url", "fetched_at").agg(F.max(weight).alias(decision))
    return captures.select(*rest).join(decided, ["url", "fetched_at"], "left").select(
        *rest, F.coalesce(f"{decision}.blocked", F.lit(False)).alias("blocked"), f"{decision}.pattern", f"{decision}.list"
    )
