"""Hand-built tables with the awkward cases, and the exact results expected from them.

All rows here are made up for the test: two customers share a name, one has
no name, one sale names an unknown customer, one price and one product and
date are missing, an order id repeats, two products tie on revenue, and the
weather replies include two conditions, an empty condition list, a bracket
inside a string, an error reply and a truncated body.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile

import pytest

from salesight import queries

UTC = dt.timezone.utc
SALES_SCHEMA = (
    "order_id bigint, customer_id bigint, product_id bigint, quantity bigint, price double, "
    "order_date timestamp_ntz, source_file string, line_no bigint, received_at timestamp"
)
USERS_SCHEMA = (
    "id bigint, name string, username string, email string, "
    "address struct<street:string,suite:string,city:string,zipcode:string,geo:struct<lat:string,lng:string>>, "
    "phone string, website string, company struct<name:string,catchPhrase:string,bs:string>, fetched_at timestamp"
)
REPLIES_SCHEMA = (
    "request_id bigint, customer_id bigint, lat double, lon double, requested_at timestamp, status bigint, body string"
)


def _day(s: str | None):
    return dt.datetime.fromisoformat(s) if s else None


def _sales():
    landed = dt.datetime(2023, 2, 1, tzinfo=UTC)
    rows = [
        (1, 1, 10, 2, 5.00, "2022-01-31"),
        (1, 2, 11, 1, 10.00, "2022-02-01"),
        (2, 3, 12, 3, 1.50, "2023-01-15"),
        (3, 99, 13, 1, 7.00, "2022-01-10"),
        (4, 4, 14, 4, None, "2022-03-05"),
        (5, 1, None, 1, 2.00, None),
    ]
    return [(*r[:5], _day(r[5]), "landing/f1.csv", i + 2, landed) for i, r in enumerate(rows)]


def _address(lat, lng):
    return ("1 Main St", "Apt 1", "Town", "00000", (lat, lng))


def _users():
    t0 = dt.datetime(2023, 1, 1, tzinfo=UTC)
    t1 = dt.datetime(2023, 6, 1, tzinfo=UTC)
    company = ("Co", "phrase", "bs")
    return [
        (1, "Old Ann", "ann1", "old@example.com", _address("0", "0"), "1", "w", company, t0),
        (1, "Ann", "ann1", "ann1@example.com", _address("-12.25", "40.5"), "1", "w", company, t1),
        (2, "Ann", "ann2", "ANN2@Example.COM", _address(" 40.5 ", "-3.75"), "2", "w", company, t1),
        (3, None, "nobody", "", None, "3", "w", company, t1),
        (4, "Bo", "bo", "bo@example.com", _address("x", "1.0"), "4", "w", company, t1),
        (5, "Cy", "cy", "cy@example.com", _address("12,5", "2.0"), "5", "w", company, t1),
    ]


def _reply(conditions, temp=10.0, humidity=50, wind=1.5):
    return json.dumps(
        {"weather": [{"id": 1, "main": m, "description": d, "icon": "x"} for m, d in conditions],
         "main": {"temp": temp, "humidity": humidity}, "wind": {"speed": wind}, "cod": 200}
    )


def _replies():
    t = [dt.datetime(2023, 3, d, tzinfo=UTC) for d in (1, 2, 3)]
    return [
        (1, 1, 0.0, 0.0, t[0], 200, _reply([("Rain", "rain"), ("Mist", "mist")], temp=11.5)),
        (2, 2, 0.0, 0.0, t[0], 200, _reply([("Rain", "[light] rain")], temp=12.0)),
        (3, 3, 0.0, 0.0, t[0], 200, _reply([])),
        (4, 4, 0.0, 0.0, t[0], 200, _reply([("Snow", "snow")], temp=-2.0)),
        (5, 4, 0.0, 0.0, t[1], 429, json.dumps({"cod": 429, "message": "slow down"})),
        (6, 5, 0.0, 0.0, t[0], 200, _reply([("Clear", "clear")], temp=20.0)),
        (7, 5, 0.0, 0.0, t[2], 200, '{"weather":[{"main":"Fog"'),
        (8, 1, 0.0, 0.0, t[2], None, None),
    ]


@pytest.fixture(scope="module")
def edge_dir(spark):
    folder = tempfile.mkdtemp(prefix="edge-tables-")
    for name, rows, schema in [
        ("sale_records", _sales(), SALES_SCHEMA),
        ("user_records", _users(), USERS_SCHEMA),
        ("weather_replies", _replies(), REPLIES_SCHEMA),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_joined_relations_drop_unknown_customer(spark, edge_dir):
    assert len(_rows(queries.sales_customers(spark, edge_dir))) == 5
    weather_rows = _rows(queries.weather_transaction(spark, edge_dir))
    assert len(weather_rows) == 5
    assert all(r[0] != 3 for r in weather_rows)


def test_customers_parse_coordinates(spark, edge_dir):
    got = {r.customer_id: (r.name, r.lat, r.lon) for r in queries.customers(spark, edge_dir).collect()}
    assert got == {
        1: ("Ann", -12.25, 40.5),
        2: ("Ann", 40.5, -3.75),
        3: (None, None, None),
        4: ("Bo", None, 1.0),
        5: ("Cy", None, 2.0),
    }


def test_sales_by_name_sums_ids_and_skips_null_names(spark, edge_dir):
    assert sorted(_rows(queries.sales_by_cus(spark, edge_dir))) == [("Ann", 4, 22.0), ("Bo", 4, 0.0)]


def test_avg_quant(spark, edge_dir):
    assert sorted(_rows(queries.avg_quant(spark, edge_dir))) == [(10, 2.0), (11, 1.0), (12, 3.0), (14, 4.0)]


def test_top_selling_breaks_ties_by_product(spark, edge_dir):
    assert _rows(queries.top_selling(spark, edge_dir)) == [(10, 10.0), (11, 10.0), (12, 4.5), (14, 0.0)]


def test_monthly_volume_keeps_year(spark, edge_dir):
    assert sorted(_rows(queries.monthly_volume(spark, edge_dir))) == [
        ("2022-01", 10.0), ("2022-02", 10.0), ("2022-03", 0.0), ("2023-01", 4.5),
    ]


def test_avg_sale_weather_uses_first_condition(spark, edge_dir):
    got = dict(_rows(queries.avg_sale_weather(spark, edge_dir)))
    assert set(got) == {"Rain", "Snow"}
    assert math.isclose(got["Rain"], 22 / 3) and got["Snow"] is None


def test_products_include_unknown_customers_and_one_null(spark, edge_dir):
    got = [r[0] for r in _rows(queries.products(spark, edge_dir))]
    assert sorted(got, key=lambda v: (v is None, v)) == [10, 11, 12, 13, 14, None]


def test_duplicate_and_rekeyed_orders(spark, edge_dir):
    dups = _rows(queries.duplicate_orders(spark, edge_dir))
    assert sorted((r[0], r[1]) for r in dups) == [(1, 1), (1, 2)]
    rekeyed = {r.line_no: r.order_id for r in queries.rekey_orders(spark, edge_dir).collect()}
    assert [rekeyed[n] for n in range(2, 8)] == [6, 11, 2, 3, 4, 5]


def test_weather_parsing_edge_cases(spark, edge_dir):
    parsed = {r.request_id: r for r in queries.parse_weather_replies(spark, edge_dir).collect()}
    assert parsed[1].weather_main == "Rain" and parsed[1].ok
    assert parsed[2].weather_description == "[light] rain"
    assert parsed[3].ok and parsed[3].weather_main is None
    assert not parsed[5].ok and parsed[5].status == 429
    assert not parsed[7].ok and parsed[7].weather_main is None
    assert not parsed[8].ok
    snapshot = {r.customer_id: r.weather_main for r in queries.user_weather(spark, edge_dir).collect()}
    assert snapshot == {1: "Rain", 2: "Rain", 3: None, 4: "Snow", 5: "Clear"}


def test_reports_are_ordered(spark, edge_dir):
    assert _rows(queries.report_customer_spending(spark, edge_dir)) == [("Ann", 22.0), ("Bo", 0.0)]
    assert _rows(queries.report_top_products(spark, edge_dir)) == [("10", 10.0), ("11", 10.0), ("12", 4.5), ("14", 0.0)]


def test_email_domains_ignore_case(spark, edge_dir):
    got = dict(_rows(queries.email_domain_counts(spark, edge_dir)))
    assert got == {"example.com": 4}


def test_orphans_and_customers_without_sales(spark, edge_dir):
    orphans = _rows(queries.orphan_sales(spark, edge_dir))
    assert [(r[1], r[-1]) for r in orphans] == [(99, "unknown_customer")]
    assert _rows(queries.customers_without_sales(spark, edge_dir)) == [(5, "Cy")]
