"""The summaries agree with their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from salesight import queries
from salesight.operators import summaries
from tests.conftest import assert_same_rows

CASES = [
    (queries.sales_by_cus, summaries.SALES_BY_CUS_SQL, False),
    (queries.avg_quant, summaries.AVG_QUANT_SQL, False),
    (queries.product_revenue, summaries.PRODUCT_REVENUE_SQL, False),
    (queries.top_selling, summaries.TOP_SELLING_SQL, True),
    (queries.monthly_volume, summaries.MONTHLY_VOLUME_SQL, False),
    (queries.avg_sale_weather, summaries.AVG_SALE_WEATHER_SQL, False),
    (queries.products, summaries.PRODUCTS_SQL, False),
    (queries.report_customer_spending, summaries.REPORT_CUSTOMER_SPENDING_SQL, True),
    (queries.report_top_products, summaries.REPORT_TOP_PRODUCTS_SQL, True),
    (queries.dashboard_series, summaries.DASHBOARD_SERIES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_summary_matches_reference(spark, medium_dir, job, sql, ordered):
    assert_same_rows(job(spark, medium_dir), medium_dir, sql, ordered=ordered)
