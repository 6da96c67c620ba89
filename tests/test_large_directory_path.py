"""With a directory too large to broadcast, joins shuffle and give the same results."""

from __future__ import annotations

import pytest

from salesight import queries
from salesight.operators import analytics, enrich, quality, summaries
from tests.conftest import assert_same_rows

CASES = [
    (queries.sales_by_cus, summaries.SALES_BY_CUS_SQL),
    (queries.top_selling, summaries.TOP_SELLING_SQL),
    (queries.avg_sale_weather, summaries.AVG_SALE_WEATHER_SQL),
    (queries.sales_customers, enrich.SALES_CUSTOMERS_SQL),
    (queries.weather_transaction, enrich.WEATHER_TRANSACTION_SQL),
    (queries.cohort_retention, analytics.COHORT_RETENTION_SQL),
    (queries.running_customer_spending, analytics.RUNNING_CUSTOMER_SPENDING_SQL),
    (queries.weather_revenue_pivot, analytics.WEATHER_REVENUE_PIVOT_SQL),
    (queries.late_sales, quality.LATE_SALES_SQL),
]


@pytest.fixture
def no_broadcast(spark):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name in names:
        spark.conf.unset(name)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_shuffle_joins_match_reference(spark, medium_dir, no_broadcast, job, sql):
    assert_same_rows(job(spark, medium_dir), medium_dir, sql)
