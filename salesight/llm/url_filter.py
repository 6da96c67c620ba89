"""Dated domain lists applied to web captures as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The lower-case host of an absolute URL, without user and port; null where there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Dated entries ``(domain, listed_at, action)`` as ``(domain, action, valid_from, valid_to)``.

    ``action`` is ``block``, ``allow`` or ``remove``. An entry holds until the
    domain's next one, the last one for good; ``remove`` only ends what held.
    Of entries with the same time, ``remove`` gives way to ``block`` and that to
    ``allow``. Entries that lack a field are left out.
    """
    strength = F.when(F.col("action") == "allow", 2).when(F.col("action") == "block", 1).when(F.col("action") == "remove", 0)
    known = entries.select(F.lower("domain").alias("domain"), "listed_at", strength.alias("strength")).dropna()
    known = known.groupBy("domain", "listed_at").agg(F.max("strength").alias("strength"))
    later = Window.partitionBy("domain").orderBy("listed_at")
    known = known.withColumn("valid_to", F.lead("listed_at").over(later)).where("strength > 0")
    return known.select("domain", F.when(F.col("strength") == 2, "allow").otherwise("block").alias("action"), F.col("listed_at").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with the list entry in force for it at ``fetched_at``, and whether it is ``blocked``.

    ``captures`` has ``url`` and ``fetched_at``; its other columns are kept, and
    the added ones are ``host, listed_domain, action, listed_since, blocked``
    (replacing columns of these names). An entry covers its domain and all below
    it; the most specific one in force decides. Captures without a host or a
    time match nothing and pass. Each pair of host and time is looked up once,
    however many captures share it.
    """
    added = ["host", "listed_domain", "action", "listed_since", "blocked"]
    rows = captures.drop(*added).withColumn("host", url_host(F.col("url")))
    asked = rows.select("host", "fetched_at").dropna().distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = asked.select("host", "fetched_at", F.explode(above).alias("domain"))
    active = (F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = asked.join(validity_intervals(entries), "domain").where(active)
    best = F.max(F.struct(F.length("domain").alias("depth"), "domain", "action", "valid_from")).alias("best")
    hits = hits.groupBy(F.col("host").alias("at_host"), F.col("fetched_at").alias("at_time")).agg(best)
    found = rows.join(hits, (rows["host"] == hits["at_host"]) & (rows["fetched_at"] == hits["at_time"]), "left")
    return found.select(
        *[rows[c] for c in rows.columns],
        F.col("best.domain").alias("listed_domain"),
        F.col("best.action").alias("action"),
        F.col("best.valid_from").alias("listed_since"),
        F.coalesce(F.col("best.action") == "block", F.lit(False)).alias("blocked"),
    )
