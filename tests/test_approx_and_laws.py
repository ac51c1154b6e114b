"""Sketch estimates stay inside their error bounds; KPIs obey their laws."""

from __future__ import annotations

from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketmart.functions.columns import half_up_2dp
from basketmart.operators import approximate, behaviour, dashboard, kpis, quality
from basketmart.plans.mart import build_mart_frames
from basketmart.sources.tables import read_raw_tables


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_raw_tables(spark, sf001)


@pytest.fixture(scope="module")
def mart(spark, raw):
    m = build_mart_frames(spark, raw)
    return replace(m, **{name: getattr(m, name).cache() for name in ("stg_order_lines", "dim_product", "dim_customer", "fact_orders")})


def test_weekly_active_estimate_within_five_percent(mart):
    exact = dict(kpis.kpi_weekly_active_customers(mart.fact_orders, mart.dim_date).collect())
    approx = dict(approximate.approx_weekly_active_customers(mart.fact_orders, mart.dim_date).collect())
    assert approx.keys() == exact.keys()
    for week, value in exact.items():
        assert abs(approx[week] - value) <= 0.05 * value


def test_department_customers_within_five_percent(mart):
    exact = dict(
        mart.fact_orders.join(mart.dim_product, "product_id")
        .groupBy("department")
        .agg(F.countDistinct("customer_id"))
        .collect()
    )
    approx = dict(approximate.approx_distinct_customers_by_department(mart.fact_orders, mart.dim_product).collect())
    assert approx.keys() == exact.keys()
    for department, value in exact.items():
        assert abs(approx[department] - value) <= 0.05 * value


def test_basket_percentiles_rank_bound(mart):
    sizes = [r["items"] for r in kpis.basket_sizes(mart.fact_orders).collect()]
    n = len(sizes)
    got = approximate.approx_basket_percentiles(mart.fact_orders).first()
    assert got["min_items"] == min(sizes) and got["max_items"] == max(sizes)
    for p, v in ((0.5, got["p50_items"]), (0.9, got["p90_items"]), (0.99, got["p99_items"])):
        assert v in sizes
        assert sum(s < v for s in sizes) <= (p + 0.01) * n
        assert sum(s <= v for s in sizes) >= (p - 0.01) * n


def test_heavy_products_bounds(raw):
    lines = raw.basket_lines
    n = lines.count()
    exact = dict(lines.where("product_id IS NOT NULL").groupBy("product_id").count().collect())
    found = dict(approximate.approx_heavy_products(lines).collect())
    for product, count in exact.items():
        if count >= 0.011 * n:
            assert product in found
        if count < 0.009 * n:
            assert product not in found
    for product, estimate in found.items():
        assert abs(estimate - exact[product]) <= 0.001 * n


def test_revenue_laws(mart):
    f, dd, dp = mart.fact_orders, mart.dim_date, mart.dim_product
    dated = f.join(dd.select(F.col("date_id").alias("order_date_id")), "order_date_id", "left_semi")
    total_dated = dated.agg(F.sum("revenue")).first()[0]
    trend = dashboard.dashboard_trend(f, dd).agg(F.sum("revenue")).first()[0]
    growth = kpis.kpi_monthly_revenue_growth(f, dd).agg(F.sum("revenue")).first()[0]
    assert trend == growth == total_dated
    by_department = kpis.kpi_revenue_by_department(f, dp).agg(F.sum("revenue")).first()[0]
    by_department_month = kpis.kpi_department_monthly_revenue(f, dp, dd).agg(F.sum("revenue")).first()[0]
    in_dim_dated = dated.join(dp, "product_id", "left_semi").agg(F.sum("revenue")).first()[0]
    assert by_department_month == in_dim_dated
    assert by_department >= by_department_month


def test_weekly_laws(mart):
    f, dd = mart.fact_orders, mart.dim_date
    actives = kpis.kpi_weekly_active_customers(f, dd).collect()
    per_order = kpis.kpi_orders_per_active_customer(f, dd).collect()
    assert [(r[0], r[1]) for r in actives] == [(r[0], r[1]) for r in per_order]
    scorecard = kpis.kpi_weekly_scorecard(f, dd).collect()
    assert [(r[0], r[3]) for r in scorecard] == [(r[0], r[1]) for r in actives]


def test_cohort_laws(mart):
    rows = kpis.kpi_cohort_retention_elapsed(mart.fact_orders, mart.dim_date).collect()
    first = [r for r in rows if r["months_since_cohort"] == 0]
    assert first and all(r["retention_rate"] == 1.0 and r["active_customers"] == r["cohort_size"] for r in first)
    assert all(0 < r["retention_rate"] <= 1 for r in rows)
    cohorts = {r["cohort_month"] for r in rows}
    assert cohorts == {r["cohort_month"] for r in first}


def test_results_do_not_depend_on_partitioning(mart):
    f = mart.fact_orders
    shuffled = f.repartition(13, "customer_id")
    for op in (kpis.kpi_total_revenue, kpis.kpi_avg_basket_size, kpis.kpi_repeat_purchase_rate, quality.qa_null_rates):
        assert sorted(op(f).collect()) == sorted(op(shuffled).collect())
    assert sorted(behaviour.product_reorder_rate(f).collect()) == sorted(
        behaviour.product_reorder_rate(shuffled).collect()
    )


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**6)), min_size=1, max_size=20))
def test_half_up_rounding_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long").select(half_up_2dp("n", "d", precision=20).alias("r"))
    got = [r[0] for r in df.collect()]
    for (n, d), value in zip(pairs, got):
        q = Fraction(n, d) * 100
        expected = (q.numerator * 2 + q.denominator) // (2 * q.denominator)
        assert value * 100 == expected
