"""Physical plans: no Python in the hot path, one scan where one suffices,
top-k without a full sort, and broadcasts only of bounded lookups."""

from __future__ import annotations

import re

import pytest

from basketmart.operators import dashboard, kpis, quality
from basketmart.plans.mart import build_mart_frames
from basketmart.plans.mart import read_mart
from basketmart.session import INITIAL_PARTITIONS, LINES_PER_PARTITION, partition_for
from basketmart.sources.storage import Warehouse
from basketmart.plans.mart import build_mart
from basketmart.sources.tables import read_raw_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, sf0001, tmp_path_factory):
    raw = read_raw_tables(spark, sf0001)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("plans")))
    build_mart(spark, raw, warehouse)
    return read_mart(warehouse)


def test_lazy_mart_has_no_python(spark, sf0001):
    mart = build_mart_frames(spark, read_raw_tables(spark, sf0001))
    text = plan(kpis.kpi_cohort_retention(mart.fact_orders, mart.dim_date))
    assert "Python" not in text and "ArrowEval" not in text


def test_null_profile_scans_the_fact_once(stored):
    text = plan(quality.qa_null_rates(stored.fact_orders))
    assert text.count("FileScan parquet") == 1


@pytest.mark.parametrize(
    "query",
    [
        lambda m: dashboard.dashboard_kpi_cards(m.fact_orders),
        lambda m: kpis.kpi_weekly_scorecard(m.fact_orders, m.dim_date),
        lambda m: quality.qa_reorder_flag_consistency(m.fact_orders),
    ],
    ids=["cards", "scorecard", "reorder flags"],
)
def test_combined_figures_read_the_fact_once(stored, query):
    text = plan(query(stored))
    assert len(re.findall(r"FileScan parquet.*mart/fact_orders", text)) == 1


def test_fact_scan_is_pruned_and_pushed(stored):
    df = quality.qa_suspicious_prices(stored.fact_orders)
    text = plan(df)
    assert "TakeOrderedAndProject" in text
    assert "PushedFilters" in text
    narrow = plan(kpis.kpi_total_revenue(stored.fact_orders))
    assert "ReadSchema: struct<revenue:decimal(18,4)>" in narrow


def test_top_products_is_a_top_k(stored):
    text = plan(kpis.kpi_top_products(stored.fact_orders, stored.dim_product))
    assert "TakeOrderedAndProject" in text


def test_only_bounded_tables_are_broadcast(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mart = build_mart_frames(spark, read_raw_tables(spark, sf0001))
        text = plan(mart.fact_orders)
        # aisles, departments and base prices are broadcast; the header and
        # price joins are shuffled once the automatic size rule is off.
        assert text.count("BroadcastExchange") == 3
        assert "SortMergeJoin" in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_figures_per_order_need_no_further_shuffle_of_the_fact(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = build_mart_frames(spark, read_raw_tables(spark, sf0001)).fact_orders
        assert plan(kpis.basket_sizes(fact)).count("Exchange hashpartitioning") == plan(fact).count("Exchange hashpartitioning")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_prices_reach_the_lines_without_a_shuffle_by_product(spark, sf0001):
    # One byte: Spark itself broadcasts nothing, as with a catalogue beyond its size rule.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        text = plan(build_mart_frames(spark, read_raw_tables(spark, sf0001)).fact_orders)
        assert not re.search(r"hashpartitioning\(product_id#\d+L, \d+\)", text)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shuffles_start_from_more_partitions_for_more_lines(spark):
    partition_for(spark, 1_000)
    assert spark.conf.get(INITIAL_PARTITIONS, None) is None
    try:
        partition_for(spark, 1_000 * LINES_PER_PARTITION)
        assert spark.conf.get(INITIAL_PARTITIONS) == "1000"
        partition_for(spark, 10 * LINES_PER_PARTITION)
        assert spark.conf.get(INITIAL_PARTITIONS) == "1000"
    finally:
        spark.conf.unset(INITIAL_PARTITIONS)


def test_cohorts_scan_the_fact_once(stored):
    text = plan(kpis.kpi_cohort_retention(stored.fact_orders, stored.dim_date))
    assert text.count("mart/fact_orders") == 1 or text.count("mart.fact_orders") == 1


def test_basket_sizes_shuffle_on_order_and_product(stored):
    # A hot order is spread over tasks: the first shuffle is keyed on both columns.
    text = plan(kpis.basket_sizes(stored.fact_orders))
    assert re.search(r"hashpartitioning\(order_id#\d+L, product_id#\d+L", text)
