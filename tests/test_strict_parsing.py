"""Text that almost parses is rejected. The broken lines and bodies are made up for the test."""

from __future__ import annotations

import datetime as dt

from salesight import queries
from salesight.functions.json_fields import is_json_object
from salesight.operators import weather
from salesight.sources import directory


def test_text_after_a_json_object_makes_it_invalid(spark):
    bodies = ['{"a":1}', ' {"a":{"b":[1]}} ', "{}", '{"a":1} xyz', '{"a":1}}', '{"a":1},"b":2', '{"a":1', "[1]", "", None]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_json_object("body").alias("ok")).collect()
    assert [r.body for r in rows if r.ok] == bodies[:3]


def test_numbers_are_read_however_json_writes_them(spark):
    now = dt.datetime(2024, 1, 1)
    geo = ['{"lat":0.0001,"lng":"1.0E-4"}', '{"lat":" 12.5 ","lng":-7}', '{"lat":"NaN","lng":"Infinity"}']
    body = ",".join(f'{{"id":{i},"address":{{"geo":{g}}}}}' for i, g in enumerate(geo))
    pages = spark.createDataFrame([(1, now, 1, 200, f"[{body}]")], "fetch_id long, fetched_at timestamp, page long, status long, body string")
    users = directory.directory_users(pages).orderBy("customer_id").collect()
    assert [(u.lat, u.lon) for u in users] == [(0.0001, None), (12.5, -7.0), (None, None)]
    replies = spark.createDataFrame(
        [(1, 1, now, 200, '{"main":{"humidity":45.0,"pressure":1e3},"wind":{"deg":10.0}}')],
        "request_id long, customer_id long, requested_at timestamp, status long, body string",
    )
    assert weather.parse_weather_replies(replies).first().main_humidity == 45
    flat = weather.flatten_weather_replies(replies).first()
    assert (flat.main_humidity, flat.main_pressure, flat.wind_deg) == (45, 1000, 10)


def test_weather_of_customers_who_left_the_directory_is_ignored(spark, tmp_path):
    now = dt.datetime(2024, 1, 1)
    tables = {
        "sale_records": ([(i, i, 1, 1, 1.0, now, "f", i, now) for i in (1, 2)], "order_id long, customer_id long, product_id long, quantity long, price double, order_date timestamp_ntz, source_file string, line_no long, received_at timestamp"),
        "user_records": ([(1, now)], "id long, fetched_at timestamp"),
        "weather_replies": ([(i, i, 0.0, 0.0, now, 200, "{}") for i in (1, 2)], "request_id long, customer_id long, lat double, lon double, requested_at timestamp, status long, body string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert [r.order_id for r in queries.weather_transaction(spark, str(tmp_path)).collect()] == [1]
