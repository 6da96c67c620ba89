"""Recommendations, score deciles and forecasts against brute force, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from salesight.operators.evaluation import backtest, judged_scores


@pytest.mark.parametrize("n", [3, 27, 40])
def test_auc_and_deciles_match_all_pairs(spark, n):
    rng = random.Random(n)
    scored = [(rng.choice([0.1, 0.2, 0.5, 0.5, 0.9]) if n > 3 else i / 10, i % 3 > 0) for i in range(n)]
    pairs = [1.0 if a > b else 0.5 if a == b else 0.0 for a, x in scored if x for b, y in scored if not y]
    found = judged_scores(spark.createDataFrame(scored, "score double, bought boolean")).orderBy("decile").collect()
    sizes = [n // 10 + (i < n % 10) for i in range(10)]
    assert [(r.decile, r.n_customers) for r in found] == [(i + 1, s) for i, s in enumerate(sizes) if s]
    assert all(r.auc == pytest.approx(sum(pairs) / len(pairs)) for r in found)
    assert sum(r.n_buyers for r in found) == sum(x for _, x in scored)
    means = [r.mean_score for r in found]
    assert means == sorted(means, reverse=True)


def test_deciles_without_buyers_or_customers(spark):
    found = judged_scores(spark.createDataFrame([(0.5, False)], "score double, bought boolean")).collect()
    assert [(r.decile, r.n_customers, r.auc) for r in found] == [(1, 1, None)]
    assert judged_scores(spark.createDataFrame([], "score double, bought boolean")).collect() == []


def test_backtest_matches_a_recursion(spark):
    month = lambda i: dt.date(2024 + i // 12, i % 12 + 1, 1)
    history = {1: {0: 1000, 1: 3000, 4: 500}, 2: {2: None, 3: 700}, 3: {5: 900}}
    rows = [(p, month(i), v) for p, months in history.items() for i, v in months.items()]
    expected = []
    for target in (3, 5):
        errors = []
        for months in history.values():
            if min(months) >= target:
                continue
            value = lambda i: (months.get(i) or 0) / 100
            level = value(min(months))
            for i in range(min(months) + 1, target):
                level = 0.5 * value(i) + 0.5 * level
            errors.append((level, value(target), value(target - 1)))
        rmse = lambda i: (sum((e[i] - e[1]) ** 2 for e in errors) / len(errors)) ** 0.5
        expected.append((month(target).strftime("%Y-%m"), len(errors), sum(e[1] for e in errors), sum(e[0] for e in errors), rmse(0), rmse(2)))
    found = backtest(spark.createDataFrame(rows, "product_id long, month_start date, value long"), [month(3), month(5)])
    assert [tuple(r) for r in found.orderBy("month").collect()] == [(*e[:2], *map(pytest.approx, e[2:])) for e in expected]
