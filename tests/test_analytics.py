"""Further summaries agree with their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from salesight import queries
from salesight.operators import analytics as a
from salesight.operators import weather
from tests.conftest import assert_same_rows

CASES = [
    (queries.spending_by_customer_id, a.SPENDING_BY_CUSTOMER_ID_SQL),
    (queries.monthly_units, a.MONTHLY_UNITS_SQL),
    (queries.daily_revenue, a.DAILY_REVENUE_SQL),
    (queries.product_month_revenue, a.PRODUCT_MONTH_REVENUE_SQL),
    (queries.top_products_per_month, a.TOP_PRODUCTS_PER_MONTH_SQL),
    (queries.top_products_by_weather, a.TOP_PRODUCTS_BY_WEATHER_SQL),
    (queries.top_customers, a.TOP_CUSTOMERS_SQL),
    (queries.customer_rfm, a.CUSTOMER_RFM_SQL),
    (queries.avg_order_value, a.AVG_ORDER_VALUE_SQL),
    (queries.cohort_retention, a.COHORT_RETENTION_SQL),
    (queries.month_over_month_growth, a.MONTH_OVER_MONTH_GROWTH_SQL),
    (queries.running_customer_spending, a.RUNNING_CUSTOMER_SPENDING_SQL),
    (queries.revenue_rollup, a.REVENUE_ROLLUP_SQL),
    (queries.weather_revenue_pivot, a.WEATHER_REVENUE_PIVOT_SQL),
    (queries.revenue_by_temperature_band, a.REVENUE_BY_TEMPERATURE_BAND_SQL),
    (queries.customer_geo_cells, a.CUSTOMER_GEO_CELLS_SQL),
    (queries.product_weather_lift, a.PRODUCT_WEATHER_LIFT_SQL),
    (queries.revenue_by_weather_at_sale, a.REVENUE_BY_WEATHER_AT_SALE_SQL),
    (queries.tag_weather_replies, weather.TAG_WEATHER_REPLIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), medium_dir, sql)
