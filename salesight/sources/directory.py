"""The customer directory delivered as raw JSON pages, and merging it into the stored customers.

A page is usable when its status is 200 and its body is a JSON array. For each
page number the latest usable fetch wins (ties to the larger fetch id). Each
array element is a user; coordinates may arrive as JSON strings or numbers, so
they are declared as text (Spark keeps a number's text) and read as decimals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesight.functions import decimal_text, is_json_array
from salesight.operators.users import current_users, with_coordinates
from salesight.sources import http

# One directory entry as served; only the fields the job keeps are declared.
USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField(
            "address",
            T.StructType(
                [
                    T.StructField(
                        "geo", T.StructType([T.StructField("lat", T.StringType()), T.StructField("lng", T.StringType())])
                    )
                ]
            ),
        ),
    ]
)
# The coordinates of an entry that sends them as JSON numbers; text reads as NULL.
NUMERIC_GEO = "address struct<geo: struct<lat: double, lng: double>>"
DIRECTORY_COLUMNS = ["customer_id", "name", "username", "email", "lat", "lon"]


def _usable() -> F.Column:
    return F.coalesce(F.col("status") == 200, F.lit(False)) & is_json_array("body")


def failed_pages(pages: DataFrame) -> DataFrame:
    """Quarantine output: pages that are not 200 or whose body is not a JSON array."""
    return pages.where(~_usable())


def directory_users(pages: DataFrame) -> DataFrame:
    """One row per user id from the latest usable pages, with numeric coordinates."""
    usable = pages.where(_usable())
    latest_page = usable.groupBy("page").agg(
        F.max_by(F.struct("fetched_at", "body"), F.struct("fetched_at", "fetch_id")).alias("p")
    )
    users = latest_page.select(
        F.col("p.fetched_at").alias("fetched_at"),
        F.col("page"),
        F.explode(F.from_json(F.col("p.body"), "array<string>")).alias("element"),
    )
    # Each element is parsed by itself, so an odd one doesn't spoil its page.
    users = users.select(
        "fetched_at", "page", F.from_json("element", USER_SCHEMA).alias("user"), F.from_json("element", NUMERIC_GEO).alias("sent")
    )
    users = users.select("fetched_at", "page", "user.*", F.col("sent.address.geo").alias("number")).where(F.col("id").isNotNull())
    # Spark writes a small number's text with an exponent, which is no decimal text.
    number = lambda c: F.when(F.col(c).between(-1e308, 1e308), F.col(c))  # not "NaN" or "Infinity"
    entry = F.struct(
        "name",
        "username",
        "email",
        F.coalesce(decimal_text(F.col("address.geo.lat")), number("number.lat")).alias("lat"),
        F.coalesce(decimal_text(F.col("address.geo.lng")), number("number.lng")).alias("lon"),
        "fetched_at",
    )
    latest = users.groupBy("id").agg(F.max_by(entry, F.struct("fetched_at", "page")).alias("u"))
    return latest.select(
        F.col("id").alias("customer_id"),
        *[F.col(f"u.{c}").alias(c) for c in ["name", "username", "email", "lat", "lon", "fetched_at"]],
    )


# A directory entry with every field that the stored directory tracks.
ENTRY_SCHEMA = (
    "id long, name string, username string, email string, "
    "address struct<street: string, suite: string, city: string, zipcode: string, geo: struct<lat: string, lng: string>>, "
    "company struct<name: string, catchPhrase: string, bs: string>"
)


def latest_entries(pages: DataFrame) -> DataFrame:
    """Per user id the entry of the latest usable page that holds it, with numeric ``lat`` and ``lon``."""
    elements = pages.where(_usable()).select("fetched_at", "fetch_id", F.explode(F.from_json("body", "array<string>")).alias("element"))
    entries = elements.select(
        "fetched_at", "fetch_id", F.from_json("element", ENTRY_SCHEMA).alias("e"), F.from_json("element", NUMERIC_GEO).alias("sent")
    ).where(F.col("e.id").isNotNull())
    number = lambda c: F.when(F.col(c).between(-1e308, 1e308), F.col(c))
    lat = F.coalesce(decimal_text(F.col("e.address.geo.lat")), number("sent.address.geo.lat"))
    lon = F.coalesce(decimal_text(F.col("e.address.geo.lng")), number("sent.address.geo.lng"))
    entry = F.struct("e.*", lat.alias("lat"), lon.alias("lon"), "fetched_at")
    return entries.groupBy("e.id").agg(F.max_by(entry, F.struct("fetched_at", "fetch_id")).alias("u")).select("u.*")


def fetch_pages(
    requests: DataFrame,
    transport_factory: Callable[[], http.Transport],
    *,
    partitions: int | None = None,
    max_attempts: int = 3,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """Fetches directory pages (``requests``: page, url) on the executors.

    The result has the shape of the stored page table (fetch_id, fetched_at,
    page, status, body), so :func:`directory_users` reads either.
    """
    replies = http.fetch(
        requests,
        ["page", "url"],
        transport_factory,
        partitions=partitions,
        max_attempts=max_attempts,
        backoff_seconds=backoff_seconds,
    )
    return replies.select(
        F.monotonically_increasing_id().alias("fetch_id"),
        F.col("requested_at").alias("fetched_at"),
        "page",
        "status",
        "body",
    )


def read_saved_pages(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Users from saved directory responses (one JSON array per file), one row per user id.

    Each file's modification time stands for the time it was fetched; the
    latest file wins for an id.
    """
    users = (
        spark.read.schema(USER_SCHEMA)
        .option("multiLine", True)
        .json(paths)
        .select("*", F.col("_metadata.file_modification_time").alias("fetched_at"), F.col("_metadata.file_path").alias("file"))
        .where(F.col("id").isNotNull())
    )
    entry = F.struct(
        "name",
        "username",
        "email",
        decimal_text(F.col("address.geo.lat")).alias("lat"),
        decimal_text(F.col("address.geo.lng")).alias("lon"),
        "fetched_at",
    )
    latest = users.groupBy("id").agg(F.max_by(entry, F.struct("fetched_at", "file")).alias("u"))
    return latest.select(
        F.col("id").alias("customer_id"),
        *[F.col(f"u.{c}").alias(c) for c in ["name", "username", "email", "lat", "lon", "fetched_at"]],
    )


def stored_customers(user_records: DataFrame) -> DataFrame:
    """The customers relation with the time each entry was fetched, as stored before a merge."""
    users = with_coordinates(current_users(user_records))
    return users.select(F.col("id").alias("customer_id"), "name", "username", "email", "lat", "lon", "fetched_at")


def merge_directory(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert: per id the later ``fetched_at`` wins, ties to the newly fetched side.

    Both sides have one row per id, so the union is folded with one
    ``max_by`` aggregate instead of a window.
    """
    old = stored.select(*DIRECTORY_COLUMNS, F.col("fetched_at").alias("updated_at"), F.lit(0).alias("side"))
    new = fetched.select(*DIRECTORY_COLUMNS, F.col("fetched_at").alias("updated_at"), F.lit(1).alias("side"))
    both = old.unionByName(new)
    fields = F.struct(*DIRECTORY_COLUMNS[1:], "updated_at")
    merged = both.groupBy("customer_id").agg(F.max_by(fields, F.struct("updated_at", "side")).alias("m"))
    return merged.select("customer_id", *[F.col(f"m.{c}").alias(c) for c in DIRECTORY_COLUMNS[1:] + ["updated_at"]])


# Reference SQL (DuckDB) for loading and merging the directory.

_NUM = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"

_DIRECTORY_CTE = f"""
p AS (SELECT * FROM user_pages
      WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
      QUALIFY row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, fetch_id DESC) = 1),
e AS (SELECT fetched_at, page, unnest(json_extract(body, '$[*]')) AS j FROM p),
u AS (SELECT CAST(json_extract(j, '$.id') AS BIGINT) AS customer_id,
             json_extract_string(j, '$.name') AS name, json_extract_string(j, '$.username') AS username,
             json_extract_string(j, '$.email') AS email,
             trim(json_extract_string(j, '$.address.geo.lat')) AS lat_t,
             trim(json_extract_string(j, '$.address.geo.lng')) AS lng_t, fetched_at, page
      FROM e),
nu AS (SELECT customer_id, name, username, email,
              CASE WHEN regexp_matches(lat_t, {_NUM}) THEN CAST(lat_t AS DOUBLE) END AS lat,
              CASE WHEN regexp_matches(lng_t, {_NUM}) THEN CAST(lng_t AS DOUBLE) END AS lon, fetched_at
       FROM u WHERE customer_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY fetched_at DESC, page DESC) = 1)"""

LOAD_USER_DIRECTORY_SQL = f"""
WITH {_DIRECTORY_CTE}
SELECT * FROM nu
"""

MERGE_USER_DIRECTORY_SQL = f"""
WITH {_DIRECTORY_CTE},
old AS (SELECT id AS customer_id, name, username, email,
               CASE WHEN regexp_matches(trim(address.geo.lat), {_NUM}) THEN CAST(trim(address.geo.lat) AS DOUBLE) END AS lat,
               CASE WHEN regexp_matches(trim(address.geo.lng), {_NUM}) THEN CAST(trim(address.geo.lng) AS DOUBLE) END AS lon,
               fetched_at
        FROM user_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
b AS (SELECT *, 0 AS side FROM old UNION ALL SELECT *, 1 AS side FROM nu)
SELECT customer_id, name, username, email, lat, lon, fetched_at AS updated_at FROM b
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY fetched_at DESC, side DESC) = 1
"""
