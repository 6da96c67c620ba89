"""Directory, weather, detail and data-quality jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from salesight import queries
from salesight.operators import enrich, quality, users, weather
from tests.conftest import assert_same_rows

CASES = [
    (queries.customers, users.CUSTOMERS_SQL),
    (queries.flatten_user_records, users.FLATTEN_USER_RECORDS_SQL),
    (queries.customer_history, users.CUSTOMER_HISTORY_SQL),
    (queries.user_record_quality, users.USER_RECORD_QUALITY_SQL),
    (queries.shared_names, users.SHARED_NAMES_SQL),
    (queries.email_domain_counts, users.EMAIL_DOMAIN_COUNTS_SQL),
    (queries.parse_weather_replies, weather.PARSE_WEATHER_REPLIES_SQL),
    (queries.user_weather, weather.USER_WEATHER_SQL),
    (queries.weather_reply_errors, weather.WEATHER_REPLY_ERRORS_SQL),
    (queries.customer_weather_history, weather.CUSTOMER_WEATHER_HISTORY_SQL),
    (queries.flatten_weather_replies, weather.FLATTEN_WEATHER_REPLIES_SQL),
    (queries.weather_condition_mix, weather.WEATHER_CONDITION_MIX_SQL),
    (queries.sales_customers, enrich.SALES_CUSTOMERS_SQL),
    (queries.priced_sales, enrich.PRICED_SALES_SQL),
    (queries.weather_transaction, enrich.WEATHER_TRANSACTION_SQL),
    (queries.duplicate_orders, quality.DUPLICATE_ORDERS_SQL),
    (queries.rekey_orders, quality.REKEY_ORDERS_SQL),
    (queries.dedupe_sale_rows, quality.DEDUPE_SALE_ROWS_SQL),
    (queries.orphan_sales, quality.ORPHAN_SALES_SQL),
    (queries.customers_without_sales, quality.CUSTOMERS_WITHOUT_SALES_SQL),
    (queries.repeated_order_ids, quality.REPEATED_ORDER_IDS_SQL),
    (queries.sales_column_profile, quality.SALES_COLUMN_PROFILE_SQL),
    (queries.price_outliers, quality.PRICE_OUTLIERS_SQL),
    (queries.late_sales, quality.LATE_SALES_SQL),
    (queries.late_sales_by_file, quality.LATE_SALES_BY_FILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), medium_dir, sql)
