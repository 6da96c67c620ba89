"""Shared DuckDB fragments for the reference SQL that tests compare the queries with.

The SQL runs over views named after the input tables (``sale_records``,
``user_records``, ``weather_replies``). Money is rounded half-up on the
decimal text of the price, as the Spark side does.
"""

# Current directory entry per id and its numeric coordinates.
CURRENT_USERS_CTE = """
cur AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(address.geo.lat), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
         THEN CAST(trim(address.geo.lat) AS DOUBLE) END AS lat,
    CASE WHEN regexp_matches(trim(address.geo.lng), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
         THEN CAST(trim(address.geo.lng) AS DOUBLE) END AS lon
  FROM user_records
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)"""

# Exact value of a sale line: price rounded half-up to cents times quantity.
SALE_VALUE_SQL = (
    "CAST(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS VARCHAR) AS DECIMAL(18,2)) * quantity"
)

# Sale rows of known customers with their value and the customer's fields.
JOINED_SALES_CTE = (
    CURRENT_USERS_CTE
    + """,
j AS (
  SELECT s.*, cur.name, cur.username, cur.email, cur.lat, cur.lon,
         """
    + SALE_VALUE_SQL
    + """ AS sv
  FROM sale_records s JOIN cur ON s.customer_id = cur.id
)"""
)

# The latest usable weather reply per customer.
USER_WEATHER_CTE = """
ok AS (
  SELECT *, json_extract(body, '$.weather[0].main') IS NOT NULL AS has_cond
  FROM weather_replies
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
uw AS (
  SELECT customer_id,
         json_extract_string(body, '$.weather[0].main') AS weather_main,
         CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS main_temp,
         CAST(json_extract(body, '$.main.humidity') AS BIGINT) AS main_humidity,
         CAST(json_extract(body, '$.wind.speed') AS DOUBLE) AS wind_speed,
         requested_at
  FROM ok
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1
)"""
