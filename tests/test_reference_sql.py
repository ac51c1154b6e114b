"""Every query with reference SQL returns the rows that SQL states (sf0.01)."""

from __future__ import annotations

import os

import pytest

from basketmart.operators.sql import available, reference_sql
from basketmart.plans import jobs
from tests.oracle import compare

# Jobs whose rows come out in a defined order; the rest compare as multisets.
ORDERED = {
    "kpi_revenue_by_department",
    "kpi_top_products",
    "kpi_top_product_names",
    "kpi_weekly_active_customers",
    "kpi_monthly_revenue_growth",
    "kpi_cohort_retention",
    "kpi_cohort_retention_elapsed",
    "kpi_active_customers",
    "explain_revenue_growth",
    "replay_weekly_reviews",
    "kpi_orders_per_active_customer",
    "qa_suspicious_prices",
    "qa_large_baskets",
}

QUERIES = [name for name in available() if hasattr(jobs, name)]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    compare(df, sf001, reference_sql(name), ordered=name in ORDERED)


# The same comparison on the small tables with NULLs, repeated rows and
# repeated keys, for a cross-section of the queries.
ODD_QUERIES = [
    "upsert_order_headers",
    "build_dim_product",
    "build_dim_customer",
    "build_fact_orders",
    "kpi_avg_basket_size",
    "kpi_repeat_purchase_rate",
    "kpi_top_product_names",
    "kpi_cohort_retention",
    "kpi_active_customers",
    "explain_revenue_growth",
    "replay_weekly_reviews",
    "kpi_weekly_scorecard",
    "qa_null_rates",
    "qa_report",
    "qa_catalogue_names",
    "qa_duplicate_raw_rows",
    "qa_late_arrivals",
    "validate_catalogue",
]


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    df = getattr(jobs, name)(spark, odd)
    compare(df, odd, reference_sql(name), ordered=name in ORDERED)


# Results must not depend on the session time zone: wall-clock placement
# times are read as written and landing instants are bucketed in UTC.
ZONE_SENSITIVE = [
    "qa_late_arrivals",
    "replay_weekly_reviews",
    "assign_order_dates_by_timestamp",
    "build_dim_date",
    "qa_header_consistency",
    "dashboard_trend_by_order_date",
    "qa_orphan_lines",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_session_time_zone(spark, sf001, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = getattr(jobs, name)(spark, sf001)
        compare(df, sf001, reference_sql(name), ordered=name in ORDERED)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
