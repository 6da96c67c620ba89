"""Current-weather lookups as a distributed job.

Requests are built per *distinct* customer location, so customers who share
coordinates cost one call. The calls run on executors through
``mapInPandas``; the number of partitions bounds how many run at once. The
credential is added to the URL only inside the worker: it never appears in a
column, a plan or an error message (see :mod:`salesight.sources.http`).
Replies are meant to be written once per run (a snapshot) because Spark would
repeat the calls for every action on a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesight.functions.json_fields import is_json_object
from salesight.operators.ranks import with_position
from salesight.sources import http
from salesight.sources.http import CredentialRejected, Transport, http_transport

__all__ = [
    "CredentialRejected",
    "Transport",
    "http_transport",
    "weather_requests",
    "fetch_weather",
    "replies_per_customer",
]

DEFAULT_BASE_URL = "https://weather.example/data/2.5/weather"

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


#: What is kept of a reply.
REPLY_FIELDS = ["requested_at", "status", "body"]


def coordinate_text(col: F.Column) -> F.Column:
    """A coordinate written with exactly six decimals, rounded half-up."""
    return col.cast("decimal(12,6)").cast("string")


def weather_requests(customers: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One request per distinct (lat, lon) of customers with both coordinates."""
    located = customers.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    per_place = located.groupBy("lat", "lon").agg(F.count("*").alias("n_customers"))
    url = F.concat(
        F.lit(base_url),
        F.lit("?lon="),
        coordinate_text(F.col("lon")),
        F.lit("&lat="),
        coordinate_text(F.col("lat")),
        F.lit("&units=metric"),
    )
    return per_place.select("lat", "lon", url.alias("url"), "n_customers")


def fetch_weather(
    requests: DataFrame,
    transport_factory: Callable[[], Transport],
    credential: Callable[[], str | None] | None = None,
    *,
    partitions: int | None = None,
    max_attempts: int = 3,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """Calls the service once per request row on the executors and keeps the raw replies.

    See :mod:`salesight.sources.http` for where the transport and the
    credential live and how failures are retried.
    """
    replies = http.fetch(
        requests,
        ["lat", "lon", "url"],
        transport_factory,
        credential,
        key_param="appid",
        partitions=partitions,
        max_attempts=max_attempts,
        backoff_seconds=backoff_seconds,
    )
    return replies.select(*[f.name for f in REPLY_SCHEMA.fields])


def recorded_weather(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Answers each request from stored replies instead of the service, with the latest answer for its place.

    Raw replies are kept as they came, failed ones included. Status and body
    are NULL at places that never had an answer.
    """
    latest = F.max_by(F.struct("requested_at", "status", "body"), F.struct("requested_at", "request_id"))
    places = replies.where("status IS NOT NULL").groupBy("lat", "lon").agg(latest.alias("reply"))
    return requests.join(places, ["lat", "lon"], "left").select("lat", "lon", "url", "reply.*")


def plan_refresh(requests: DataFrame, replies: DataFrame, start: dt.datetime, max_age: dt.timedelta, per_minute: int) -> DataFrame:
    """``requests`` with the place's latest usable reply of the last ``max_age`` before ``start``, or its turn to be asked.

    Places without such a reply get a ``position`` from 1 and the ``minute`` after
    ``start`` in which the rate lets them be asked first.
    """
    recent = (F.col("requested_at") >= F.lit(start - max_age)) & (F.col("requested_at") < F.lit(start))
    usable = replies.where(recent & (F.col("status") == 200) & is_json_object("body"))
    latest = F.max_by(F.struct("request_id", *REPLY_FIELDS), F.struct("requested_at", "request_id"))
    fresh = usable.groupBy("lat", "lon").agg(latest.alias("reply"))
    places = requests.select("lat", "lon", "url").join(fresh, ["lat", "lon"], "left").select("lat", "lon", "url", "reply.*").checkpoint()
    asked = with_position(places.where("request_id is null"), F.col("lat"), F.col("lon"))
    minute = F.floor((F.col("position") - 1) / per_minute).cast("bigint")
    reused = places.where("request_id is not null").withColumns({"position": F.lit(None).cast("bigint"), "minute": F.lit(None).cast("bigint")})
    return reused.unionByName(asked.withColumn("position", F.col("position").cast("bigint")).withColumn("minute", minute))


def refresh_weather(plan: DataFrame, ask: Callable[[DataFrame], DataFrame], path: str) -> DataFrame:
    """Asks for the places that ``plan`` gives a turn and writes their replies to ``path``, beside the reused ones.

    ``ask`` answers requests (``lat, lon, url, position``), as :func:`fetch_weather_paced` does.
    """
    turns = plan.where("minute is not null")
    answers = ask(turns.select("lat", "lon", "url", "position")).select("lat", "lon", *REPLY_FIELDS)
    new = turns.drop(*REPLY_FIELDS).join(answers, ["lat", "lon"], "left")
    plan.where("minute is null").unionByName(new).drop("position").write.parquet(path)
    return plan.sparkSession.read.parquet(path)


def fetch_weather_paced(
    requests: DataFrame, transport_factory: Callable[[], Transport], credential: Callable[[], str | None] | None = None, *, per_minute: int
) -> DataFrame:
    """Calls the service once per request, and again where that failed, within its rate limit."""
    return http.fetch_paced(requests, ["lat", "lon", "url"], transport_factory, credential, per_minute=per_minute)


def replies_per_customer(customers: DataFrame, replies: DataFrame) -> DataFrame:
    """Tags each reply with the customers at its location: one row per located customer."""
    return customers.select("customer_id", "lat", "lon").join(
        replies.drop("url"), ["lat", "lon"], "inner"
    )


# Reference SQL (DuckDB) for the request builder.

WEATHER_REQUESTS_SQL = """
WITH cur AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(address.geo.lat), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
         THEN CAST(trim(address.geo.lat) AS DOUBLE) END AS lat,
    CASE WHEN regexp_matches(trim(address.geo.lng), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
         THEN CAST(trim(address.geo.lng) AS DOUBLE) END AS lon
  FROM user_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT lat, lon,
       'https://weather.example/data/2.5/weather?lon=' || CAST(CAST(CAST(lon AS VARCHAR) AS DECIMAL(12,6)) AS VARCHAR)
       || '&lat=' || CAST(CAST(CAST(lat AS VARCHAR) AS DECIMAL(12,6)) AS VARCHAR) || '&units=metric' AS url,
       COUNT(*) AS n_customers
FROM cur WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY lat, lon
"""

WEATHER_LOOKUP_SQL = f"""
WITH asked AS ({WEATHER_REQUESTS_SQL}),
latest AS (
  SELECT * FROM weather_replies WHERE status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT lat, lon, url, requested_at, status, body FROM asked LEFT JOIN latest USING (lat, lon)
"""

# Reference SQL (DuckDB): the fresh reply of each place, NULL where it must be asked for.
FRESH_WEATHER_SQL = f"""
WITH asked AS ({WEATHER_REQUESTS_SQL}),
fresh AS (
  SELECT * FROM weather_replies
  WHERE requested_at >= TIMESTAMPTZ '2024-12-02 00:00:00+00' AND requested_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
  QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT lat, lon, request_id FROM asked LEFT JOIN fresh USING (lat, lon)
"""
