"""The stored history of the customer directory, and merging newer fetches into it.

A version holds from ``valid_from`` until its successor begins; ``valid_to`` is NULL
for the current one. The history lies in hash buckets by customer, so that a merge
rewrites only the buckets in which a version is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesight.plans.committed import CommittedTables

#: Fields whose change makes a new version.
TRACKED = ["name", "username", "email", "street", "suite", "city", "zipcode", "lat", "lon", "company_name", "company_phrase", "company_bs"]


def tracked_entries(entries: DataFrame) -> DataFrame:
    """Directory entries with numeric ``lat`` and ``lon`` as flat rows of the tracked fields."""
    address = [F.col(f"address.{c}").alias(c) for c in ("street", "suite", "city", "zipcode")]
    company = [F.col("company.name").alias("company_name"), F.col("company.catchPhrase").alias("company_phrase"), F.col("company.bs").alias("company_bs")]
    return entries.select(F.col("id").alias("customer_id"), "name", "username", "email", *address, "lat", "lon", *company, "fetched_at")


def _closed(versions: DataFrame) -> DataFrame:
    """Ends each version when the customer's next one begins."""
    return versions.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from")))


def start_history(tables: CommittedTables, entries: DataFrame) -> None:
    """Stores the versions among all ``entries`` (see :func:`tracked_entries`) as the first history."""
    by_time = Window.partitionBy("customer_id").orderBy("fetched_at")
    state = F.struct(*TRACKED)
    rows = entries.dropDuplicates().withColumn("before", F.lag(state).over(by_time))
    rows = rows.withColumn("last_seen", F.max("fetched_at").over(Window.partitionBy("customer_id")))
    versions = rows.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(state)).drop("before").withColumnRenamed("fetched_at", "valid_from")
    step = tables.begin("first history")
    step.merge("history", ["customer_id"], versions.withColumn("valid_to", F.lit(None).cast("timestamp")), _closed)
    step.commit()


def added_versions(history: DataFrame, fetched: DataFrame) -> DataFrame:
    """The fetched entries that are new customers or differ from the current version, with their ``change``.

    An entry that is no newer than the last one seen of its customer adds nothing.
    """
    current = history.where("valid_to is null").select("customer_id", F.struct(*TRACKED).alias("state"), "last_seen")
    rows = fetched.join(current, "customer_id", "left")
    differs = ~F.struct(*TRACKED).eqNullSafe(F.col("state")) & (F.col("fetched_at") > F.col("last_seen"))
    change = F.when(F.col("last_seen").isNull(), "new").when(differs, "changed")
    added = rows.withColumn("change", change).where("change is not null")
    return added.select("customer_id", *TRACKED, F.col("fetched_at").alias("valid_from"), F.col("fetched_at").alias("last_seen"), "change")


def merge_fetch(tables: CommittedTables, name: str, fetched: DataFrame) -> DataFrame:
    """Adds the new versions of one directory fetch to the history and returns them."""
    step = tables.begin(name)
    added = step.append("added_versions", added_versions(step.read("history"), fetched))
    new = added.drop("change").withColumn("valid_to", F.lit(None).cast("timestamp"))
    step.merge("history", ["customer_id"], new, _closed)
    step.commit()
    return added


# Reference SQL (DuckDB): the versions that the directory pages add to the entries of user_records.
_NUMBER = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"
ADDED_VERSIONS_SQL = f"""
WITH e AS (SELECT fetched_at, fetch_id, unnest(json_extract(body, '$[*]')) AS j FROM user_pages
           WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END),
p AS (SELECT CAST(json_extract(j, '$.id') AS BIGINT) AS id, fetched_at, fetch_id,
             [json_extract_string(j, f) FOR f IN ['$.name', '$.username', '$.email', '$.address.street', '$.address.suite',
              '$.address.city', '$.address.zipcode', '$.company.name', '$.company.catchPhrase', '$.company.bs']] AS t,
             trim(json_extract_string(j, '$.address.geo.lat')) AS lat, trim(json_extract_string(j, '$.address.geo.lng')) AS lon
      FROM e QUALIFY row_number() OVER (PARTITION BY json_extract(j, '$.id') ORDER BY fetched_at DESC, fetch_id DESC) = 1),
o AS (SELECT id, fetched_at, [name, username, email, address.street, address.suite, address.city, address.zipcode,
             company.name, company.catchPhrase, company.bs] AS t, trim(address.geo.lat) AS lat, trim(address.geo.lng) AS lon
      FROM user_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
n AS (SELECT id, fetched_at, t, CASE WHEN regexp_matches(lat, {_NUMBER}) THEN CAST(lat AS DOUBLE) END AS lat,
             CASE WHEN regexp_matches(lon, {_NUMBER}) THEN CAST(lon AS DOUBLE) END AS lon FROM p WHERE id IS NOT NULL),
m AS (SELECT id, fetched_at, t, CASE WHEN regexp_matches(lat, {_NUMBER}) THEN CAST(lat AS DOUBLE) END AS lat,
             CASE WHEN regexp_matches(lon, {_NUMBER}) THEN CAST(lon AS DOUBLE) END AS lon FROM o)
SELECT n.id AS customer_id, n.t[1] AS name, n.t[2] AS username, n.t[3] AS email, n.lat, n.lon, n.fetched_at AS valid_from,
       CASE WHEN m.id IS NULL THEN 'new' ELSE 'changed' END AS change
FROM n LEFT JOIN m USING (id)
WHERE m.id IS NULL OR n.fetched_at > m.fetched_at
  AND (n.t IS DISTINCT FROM m.t OR n.lat IS DISTINCT FROM m.lat OR n.lon IS DISTINCT FROM m.lon)
"""
