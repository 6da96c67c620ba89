"""Approximate summaries, basket analysis and models, checked against exact or brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from salesight import queries
from salesight.operators import baskets, models
from tests.conftest import assert_same_rows, duck

SALE_VALUE = (
    "CAST(CAST(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS VARCHAR) AS DECIMAL(18,2)) * quantity AS DOUBLE)"
)
WEATHER = """
uw AS (SELECT customer_id, json_extract_string(body, '$.weather[0].main') AS wm,
              CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS t
       FROM weather_replies
       WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1)"""


def _df(folder, sql) -> pd.DataFrame:
    con = duck(folder)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def test_approx_distinct_customers_within_five_percent(spark, medium_dir):
    got = {r.month: r.est_customers for r in queries.approx_distinct_customers(spark, medium_dir).collect()}
    exact = _df(
        medium_dir,
        "SELECT strftime(order_date, '%Y-%m') AS m, COUNT(DISTINCT customer_id) AS c FROM sale_records "
        "WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1",
    )
    assert set(got) == set(exact.m)
    for m, c in zip(exact.m, exact.c):
        assert abs(got[m] - c) <= 0.05 * c


def _rank_ok(values: np.ndarray, estimate: float, q: float) -> bool:
    n = len(values)
    rank = int((values <= estimate).sum())
    return estimate in set(values.tolist()) and abs(rank - q * n) <= 0.01 * n + 1e-9


def test_approx_quantiles_are_actual_values_of_close_rank(spark, medium_dir):
    rows = _df(
        medium_dir,
        f"SELECT strftime(order_date, '%Y-%m') AS m, {SALE_VALUE} AS v FROM sale_records WHERE order_date IS NOT NULL",
    ).dropna()
    for r in queries.approx_sale_value_quantiles(spark, medium_dir).collect():
        values = rows[rows.m == r.month].v.to_numpy()
        assert r.n == len(values)
        for q, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(values, est, q), (r.month, q, est)


def test_approx_top_products_meet_error_bounds(spark, medium_dir):
    counts = _df(medium_dir, "SELECT product_id, COUNT(*) AS c FROM sale_records WHERE product_id IS NOT NULL GROUP BY 1")
    n = counts.c.sum()
    c = dict(zip(counts.product_id, counts.c))
    c20 = sorted(c.values(), reverse=True)[19]
    got = queries.approx_top_products(spark, medium_dir).collect()
    assert len(got) == 20
    for r in got:
        assert abs(r.est_rows - c[r.product_id]) <= 0.001 * n
    listed = {r.product_id for r in got}
    assert all(p in listed for p, k in c.items() if k > c20 + 0.002 * n)


def test_approx_median_by_weather(spark, medium_dir):
    rows = _df(
        medium_dir,
        f"WITH {WEATHER} SELECT uw.wm, {SALE_VALUE} AS v FROM sale_records s JOIN uw USING (customer_id) "
        "WHERE s.customer_id IN (SELECT id FROM user_records) AND uw.wm IS NOT NULL",
    ).dropna()
    got = queries.approx_median_sale_by_weather(spark, medium_dir).collect()
    assert {r.weather_main for r in got} == set(rows.wm)
    for r in got:
        values = rows[rows.wm == r.weather_main].v.to_numpy()
        assert r.n == len(values) and _rank_ok(values, r.median, 0.5)


def test_product_pairs_match_reference(spark, medium_dir):
    assert_same_rows(queries.product_pairs(spark, medium_dir), medium_dir, baskets.PRODUCT_PAIRS_SQL)


def test_frequent_sets_match_reference(spark, medium_dir):
    assert_same_rows(queries.frequent_product_sets(spark, medium_dir), medium_dir, baskets.FREQUENT_PRODUCT_SETS_SQL)


def test_correlation_matches_reference(spark, medium_dir):
    assert_same_rows(
        queries.weather_spend_correlation(spark, medium_dir), medium_dir, models.WEATHER_SPEND_CORRELATION_SQL
    )


def test_kmeans_is_a_fixed_point_with_four_clusters(spark, medium_dir):
    pdf = queries.customer_kmeans(spark, medium_dir).toPandas()
    assert sorted(pdf.cluster.unique()) == [0, 1, 2, 3]
    means = pdf.groupby("cluster")[["x_spend", "x_rows"]].mean()
    pts = pdf[["x_spend", "x_rows"]].to_numpy()
    d = ((pts[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pdf)), pdf.cluster.map({c: i for i, c in enumerate(means.index)}).to_numpy()]
    assert (own <= d.min(axis=1) + 1e-9).all()
    n_customers = _df(
        medium_dir, "SELECT COUNT(DISTINCT customer_id) AS c FROM sale_records WHERE customer_id IN (SELECT id FROM user_records)"
    ).c[0]
    assert len(pdf) == n_customers


def test_regression_matches_least_squares(spark, medium_dir):
    train = _df(
        medium_dir,
        f"WITH {WEATHER} SELECT CAST(quantity AS DOUBLE) AS y, price, uw.t FROM sale_records s JOIN uw USING (customer_id) "
        "WHERE s.customer_id IN (SELECT id FROM user_records) AND quantity IS NOT NULL AND price IS NOT NULL "
        "AND NOT isnan(price) AND uw.t IS NOT NULL",
    )
    x = np.column_stack([np.ones(len(train)), train.price, train.t])
    beta, *_ = np.linalg.lstsq(x, train.y, rcond=None)
    resid = train.y - x @ beta
    r2 = 1 - (resid**2).sum() / ((train.y - train.y.mean()) ** 2).sum()
    got = queries.quantity_regression(spark, medium_dir).first()
    assert got.n == len(train)
    for a, b in [(got.intercept, beta[0]), (got.coef_price, beta[1]), (got.coef_temp, beta[2]), (got.r2, r2)]:
        assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)


def test_forecast_matches_brute_force_smoothing(spark, medium_dir):
    monthly = _df(
        medium_dir,
        "SELECT product_id, date_trunc('month', order_date) AS m, "
        "COALESCE(SUM(CAST(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS VARCHAR) AS DECIMAL(18,2)) * quantity), 0) AS v "
        "FROM sale_records WHERE customer_id IN (SELECT id FROM user_records) AND order_date IS NOT NULL "
        "AND product_id IS NOT NULL GROUP BY 1, 2",
    )
    monthly["v"] = monthly.v.astype(float)
    last = monthly.m.max()
    got = {r.product_id: r for r in queries.spend_forecast(spark, medium_dir).collect()}
    assert set(got) == set(monthly.product_id)
    for pid, grp in list(monthly.groupby("product_id"))[:200]:
        series = grp.set_index("m").v.reindex(pd.date_range(grp.m.min(), last, freq="MS"), fill_value=0.0)
        level = series.iloc[0]
        for x in series.iloc[1:]:
            level = 0.5 * x + 0.5 * level
        assert math.isclose(got[pid].forecast, level, rel_tol=1e-9, abs_tol=1e-6)
        assert got[pid].n_months == len(series)


def test_repeat_purchase_model_beats_chance_on_held_out_month(spark, medium_dir):
    from pyspark.sql import functions as F

    from salesight.operators import enrich, weather
    from salesight.sources import tables

    sales = tables.sale_records(spark, medium_dir)
    users = tables.user_records(spark, medium_dir)
    active = enrich.known_measures(sales, users, ["month_start"]).where(F.col("month_start").isNotNull())
    last = active.agg(F.max("month_start")).first()[0]
    snapshot = weather.user_weather(tables.weather_replies(spark, medium_dir))
    feats = models.purchase_features(active, snapshot, last).where(F.col("label").isNotNull()).cache()
    cutoff = feats.agg(F.max("month_start")).first()[0]
    model = models.fit_repeat_purchase(feats.where(F.col("month_start") < cutoff))
    held_out = models.score(model, feats.where(F.col("month_start") == cutoff))
    assert models.auc(held_out) > 0.6
    scored = queries.repeat_purchase_model(spark, medium_dir).toPandas()
    assert scored.p_buy_next_month.between(0, 1).all() and scored.customer_id.is_unique
