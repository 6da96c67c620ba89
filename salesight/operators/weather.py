"""Weather replies: decoding, the per-customer snapshot and reply diagnostics.

A reply is usable ("ok") when its HTTP status is 200 and its body is a
complete JSON object. The snapshot of a customer is the latest usable reply
(by ``requested_at``, ties to the larger ``request_id``); it is the customer's
*current* weather, not an as-of observation for each sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesight.functions import first_element, flatten_columns, is_json_object
from salesight.operators.oracle_ctes import CURRENT_USERS_CTE, USER_WEATHER_CTE

CONDITION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]
)

# Current-weather reply in metric units. ``cod`` arrives as a number or as
# text, so it is read as text and cast afterwards. Whole numbers that a service
# may write with a fraction ("45.0") are read as DOUBLE and cast likewise.
REPLY_SCHEMA = T.StructType(
    [
        T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
        T.StructField("weather", T.ArrayType(CONDITION)),
        T.StructField("base", T.StringType()),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("feels_like", T.DoubleType()),
                    T.StructField("temp_min", T.DoubleType()),
                    T.StructField("temp_max", T.DoubleType()),
                    T.StructField("pressure", T.DoubleType()),
                    T.StructField("humidity", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("visibility", T.LongType()),
        T.StructField(
            "wind",
            T.StructType(
                [
                    T.StructField("speed", T.DoubleType()),
                    T.StructField("deg", T.DoubleType()),
                    T.StructField("gust", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("clouds", T.StructType([T.StructField("all", T.LongType())])),
        T.StructField("dt", T.LongType()),
        T.StructField(
            "sys",
            T.StructType(
                [
                    T.StructField("country", T.StringType()),
                    T.StructField("sunrise", T.LongType()),
                    T.StructField("sunset", T.LongType()),
                ]
            ),
        ),
        T.StructField("timezone", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("cod", T.StringType()),
        T.StructField("rain", T.StructType([T.StructField("1h", T.DoubleType())])),
    ]
)

CAST_TO_WHOLE = ["main_pressure", "main_humidity", "wind_deg", "cod"]

# The fields the job keeps from a reply.
WEATHER_FIELDS = ["weather_main", "main_temp", "main_humidity", "wind_speed"]


def _reply_ok() -> F.Column:
    return F.coalesce(F.col("status") == 200, F.lit(False)) & is_json_object("body")


def parse_weather_replies(replies: DataFrame) -> DataFrame:
    """Decodes every reply into flat weather fields with an ``ok`` flag.

    Failed replies are kept with their status (the quarantine output is the
    ``ok = false`` rows); their weather fields are NULL. Each body is parsed
    once into a struct column that the fields are read from; referencing the
    parse inside every conditional field would parse the body once per field.
    """
    parsed = replies.withColumns({"ok": _reply_ok(), "r": F.from_json("body", REPLY_SCHEMA)})
    first = first_element(F.col("r.weather"))

    def keep(col: F.Column) -> F.Column:
        return F.when(F.col("ok"), col)

    return parsed.select(
        "request_id",
        "customer_id",
        "requested_at",
        "status",
        "ok",
        keep(first.getField("main")).alias("weather_main"),
        keep(first.getField("description")).alias("weather_description"),
        keep(F.col("r.main.temp")).alias("main_temp"),
        keep(F.col("r.main.humidity").try_cast("bigint")).alias("main_humidity"),
        keep(F.col("r.wind.speed")).alias("wind_speed"),
    )


def failed_replies(replies: DataFrame) -> DataFrame:
    """Quarantine output: replies that are not usable, with their status and body."""
    return replies.where(~_reply_ok())


def user_weather(replies: DataFrame) -> DataFrame:
    """Current weather snapshot per customer from the latest usable reply.

    ``max_by`` over (requested_at, request_id) is an aggregate with a map-side
    phase, so a customer with a reply in every lookup run costs one row per
    task before the shuffle.
    """
    parsed = parse_weather_replies(replies).where("ok")
    fields = F.struct(*WEATHER_FIELDS, "requested_at")
    latest = parsed.groupBy("customer_id").agg(
        F.max_by(fields, F.struct("requested_at", "request_id")).alias("w")
    )
    return latest.select("customer_id", *[F.col("w").getField(c).alias(c) for c in WEATHER_FIELDS + ["requested_at"]])


def weather_reply_errors(replies: DataFrame) -> DataFrame:
    """Failed requests per HTTP status (NULL status is its own row)."""
    return (
        failed_replies(replies)
        .groupBy("status")
        .agg(F.count("*").alias("n_replies"), F.countDistinct("customer_id").alias("n_customers"))
    )


def customer_weather_history(replies: DataFrame) -> DataFrame:
    """Each customer's usable observations in time order, flagging changes of condition."""
    parsed = parse_weather_replies(replies).where("ok")
    by_time = Window.partitionBy("customer_id").orderBy("requested_at", "request_id")
    prev = F.lag("weather_main").over(by_time)
    first = F.row_number().over(by_time) == 1
    return parsed.select(
        "customer_id",
        "requested_at",
        "request_id",
        "weather_main",
        "main_temp",
        prev.alias("prev_main"),
        F.when(first, F.lit(False)).otherwise(~prev.eqNullSafe(F.col("weather_main"))).alias("changed"),
    )


def tag_weather_replies(customers: DataFrame, replies: DataFrame) -> DataFrame:
    """Every customer with the latest usable reply for their coordinates, whoever it was requested for.

    The reply's columns are NULL for customers without coordinates and at places without a reply.
    """
    reply = F.max_by(F.struct("request_id", "requested_at", "body"), F.struct("requested_at", "request_id"))
    places = replies.where(_reply_ok()).groupBy("lat", "lon").agg(reply.alias("reply"))
    tagged = customers.select("customer_id", "lat", "lon").join(places, ["lat", "lon"], "left")
    return tagged.select("customer_id", "lat", "lon", "reply.request_id", "reply.requested_at", "reply.body")


def flatten_weather_replies(replies: DataFrame) -> DataFrame:
    """Every field of each usable reply as a column named by its path.

    The conditions array is replaced by its first element, so the reply keeps
    one row per request however many conditions it carries.
    """
    usable = replies.where(_reply_ok())
    parsed = usable.select("request_id", "customer_id", F.from_json("body", REPLY_SCHEMA).alias("r"))
    reply_fields = [f for f in REPLY_SCHEMA.fields]
    one_condition = T.StructType(
        [T.StructField("weather", CONDITION) if f.name == "weather" else f for f in reply_fields]
    )
    unwrapped = parsed.select(
        "request_id",
        "customer_id",
        F.struct(
            *[
                (first_element(F.col("r.weather")) if f.name == "weather" else F.col("r").getField(f.name)).alias(f.name)
                for f in reply_fields
            ]
        ).alias("r"),
    )
    flat = unwrapped.select("request_id", "customer_id", *flatten_columns(one_condition, root=F.col("r")))
    return flat.withColumns({c: F.col(c).try_cast("bigint") for c in CAST_TO_WHOLE})


def weather_condition_mix(snapshot: DataFrame) -> DataFrame:
    """Customers per current condition with their mean temperature.

    Temperatures are summed as exact decimals (six places), so the mean does
    not depend on the order in which partitions are combined.
    """
    exact = F.sum(F.col("main_temp").cast("decimal(18,6)")).cast("double")
    return snapshot.groupBy("weather_main").agg(
        F.count("*").alias("n_customers"), F.try_divide(exact, F.count("main_temp").cast("double")).alias("mean_temp")
    )


# Reference SQL (DuckDB) for the weather operators above.

_OK = "COALESCE(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"

PARSE_WEATHER_REPLIES_SQL = f"""
SELECT request_id, customer_id, requested_at, status, ok,
       CASE WHEN ok THEN json_extract_string(body, '$.weather[0].main') END AS weather_main,
       CASE WHEN ok THEN json_extract_string(body, '$.weather[0].description') END AS weather_description,
       CASE WHEN ok THEN CAST(json_extract(body, '$.main.temp') AS DOUBLE) END AS main_temp,
       CASE WHEN ok THEN CAST(json_extract(body, '$.main.humidity') AS BIGINT) END AS main_humidity,
       CASE WHEN ok THEN CAST(json_extract(body, '$.wind.speed') AS DOUBLE) END AS wind_speed
FROM (SELECT *, {_OK} AS ok FROM weather_replies)
"""

USER_WEATHER_SQL = f"""
WITH {USER_WEATHER_CTE}
SELECT customer_id, weather_main, main_temp, main_humidity, wind_speed, requested_at FROM uw
"""

WEATHER_REPLY_ERRORS_SQL = f"""
SELECT status, COUNT(*) AS n_replies, COUNT(DISTINCT customer_id) AS n_customers
FROM weather_replies WHERE NOT {_OK} GROUP BY status
"""

CUSTOMER_WEATHER_HISTORY_SQL = f"""
WITH o AS (SELECT customer_id, requested_at, request_id,
                  json_extract_string(body, '$.weather[0].main') AS weather_main,
                  CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS main_temp
           FROM weather_replies WHERE {_OK})
SELECT customer_id, requested_at, request_id, weather_main, main_temp,
       lag(weather_main) OVER w AS prev_main,
       CASE WHEN row_number() OVER w = 1 THEN false
            ELSE (lag(weather_main) OVER w) IS DISTINCT FROM weather_main END AS changed
FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY requested_at, request_id)
"""

FLATTEN_WEATHER_REPLIES_SQL = f"""
SELECT request_id, customer_id,
  CAST(json_extract(body, '$.coord.lon') AS DOUBLE) AS coord_lon,
  CAST(json_extract(body, '$.coord.lat') AS DOUBLE) AS coord_lat,
  CAST(json_extract(body, '$.weather[0].id') AS BIGINT) AS weather_id,
  json_extract_string(body, '$.weather[0].main') AS weather_main,
  json_extract_string(body, '$.weather[0].description') AS weather_description,
  json_extract_string(body, '$.weather[0].icon') AS weather_icon,
  json_extract_string(body, '$.base') AS base,
  CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS main_temp,
  CAST(json_extract(body, '$.main.feels_like') AS DOUBLE) AS main_feels_like,
  CAST(json_extract(body, '$.main.temp_min') AS DOUBLE) AS main_temp_min,
  CAST(json_extract(body, '$.main.temp_max') AS DOUBLE) AS main_temp_max,
  CAST(json_extract(body, '$.main.pressure') AS BIGINT) AS main_pressure,
  CAST(json_extract(body, '$.main.humidity') AS BIGINT) AS main_humidity,
  CAST(json_extract(body, '$.visibility') AS BIGINT) AS visibility,
  CAST(json_extract(body, '$.wind.speed') AS DOUBLE) AS wind_speed,
  CAST(json_extract(body, '$.wind.deg') AS BIGINT) AS wind_deg,
  CAST(json_extract(body, '$.wind.gust') AS DOUBLE) AS wind_gust,
  CAST(json_extract(body, '$.clouds.all') AS BIGINT) AS clouds_all,
  CAST(json_extract(body, '$.dt') AS BIGINT) AS dt,
  json_extract_string(body, '$.sys.country') AS sys_country,
  CAST(json_extract(body, '$.sys.sunrise') AS BIGINT) AS sys_sunrise,
  CAST(json_extract(body, '$.sys.sunset') AS BIGINT) AS sys_sunset,
  CAST(json_extract(body, '$.timezone') AS BIGINT) AS timezone,
  CAST(json_extract(body, '$.id') AS BIGINT) AS id,
  json_extract_string(body, '$.name') AS name,
  TRY_CAST(json_extract_string(body, '$.cod') AS BIGINT) AS cod,
  CAST(json_extract(body, '$.rain."1h"') AS DOUBLE) AS rain_1h
FROM weather_replies WHERE {_OK}
"""

WEATHER_CONDITION_MIX_SQL = f"""
WITH {USER_WEATHER_CTE}
SELECT weather_main, COUNT(*) AS n_customers,
       CAST(SUM(CAST(main_temp AS DECIMAL(18,6))) AS DOUBLE) / CAST(NULLIF(COUNT(main_temp), 0) AS DOUBLE) AS mean_temp
FROM uw GROUP BY weather_main
"""

TAG_WEATHER_REPLIES_SQL = f"""
WITH {CURRENT_USERS_CTE},
ok AS (SELECT * FROM weather_replies WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
place AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT cur.id AS customer_id, cur.lat, cur.lon, request_id, requested_at, body
FROM cur LEFT JOIN place ON cur.lat = place.lat AND cur.lon = place.lon
"""
