"""The checks catch every planted fault; an empty fact gives the documented NULLs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from basketmart.operators import dashboard, kpis, quality
from basketmart.plans.mart import build_mart_frames
from tests.fixtures import empty_fact, fault_fact, golden_raw


@pytest.fixture(scope="module")
def dims(spark):
    return build_mart_frames(spark, golden_raw(spark))


@pytest.fixture(scope="module")
def fact(spark):
    return fault_fact(spark).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_grain_and_nulls(fact):
    assert rows(quality.qa_grain(fact)) == [(1, 1, 2)]
    nulls = rows(quality.qa_null_rates(fact))
    assert nulls == [
        ("order_id", 1, 8, Decimal("12.50")),
        ("product_id", 1, 8, Decimal("12.50")),
        ("customer_id", 1, 8, Decimal("12.50")),
        ("order_date_id", 1, 8, Decimal("12.50")),
    ]


def test_orphans(fact, dims):
    assert sorted(rows(quality.qa_orphan_products(fact, dims.dim_product)), key=str) == sorted(
        [(77, 1), (None, 1)], key=str
    )
    assert sorted(rows(quality.qa_orphan_customers(fact, dims.dim_customer)), key=str) == sorted(
        [(88, 1), (None, 1)], key=str
    )
    assert sorted(rows(quality.qa_orphan_dates(fact, dims.dim_date)), key=str) == sorted(
        [(999, 1), (None, 1)], key=str
    )


def test_money_checks(fact):
    assert rows(quality.qa_revenue_reconciliation(fact)) == [(8, 2)]
    suspicious = rows(quality.qa_suspicious_prices(fact))
    assert [r[0] for r in suspicious] == [5, None]


def test_value_profiles(fact, dims):
    assert rows(quality.qa_basket_distribution(fact)) == [(0, 1.0, 1.0, 1.0, 1)]
    q = rows(quality.qa_quantity(fact))[0]
    assert q[:2] == (1, 2) and q[2] == pytest.approx(8 / 7)
    assert rows(quality.qa_missing_dates(fact)) == [(8, 1)]
    assert rows(quality.qa_date_range(fact, dims.dim_date)) == [(dt.date(2015, 1, 1), dt.date(2015, 1, 5))]


def test_report_counts_blind_spots(fact, dims):
    report = {
        c: (v, s)
        for c, v, s in rows(quality.qa_report(fact, dims.dim_product, dims.dim_customer, dims.dim_date))
    }
    assert report["Q1"] == (1, "fail")
    assert report["Q2"] == (4, "fail")
    assert report["Q3a"] == (2, "fail")
    assert report["Q4a"] == (2, "fail")
    assert report["Q4b"] == (2, "warn")
    assert report["Q5a"] == (None, "info")
    assert report["Q6"] == (2, "fail")
    assert report["Q7a"] == (1, "fail")
    assert report["Q7b"] == (None, "info")
    ranged = {
        c: (v, s)
        for c, v, s in rows(
            quality.qa_report(
                fact, dims.dim_product, dims.dim_customer, dims.dim_date,
                expected_range=(dt.date(2015, 1, 2), dt.date(2015, 12, 31)),
            )
        )
    }
    assert ranged["Q7b"] == (1, "fail")


def test_empty_fact(spark, dims):
    f = empty_fact(spark)
    assert rows(kpis.kpi_total_orders(f)) == [(0,)]
    for one_null_row in (
        kpis.kpi_total_revenue(f),
        kpis.kpi_avg_order_value(f),
        kpis.kpi_avg_basket_size(f),
        kpis.kpi_avg_basket_size_unrounded(f),
        kpis.kpi_repeat_purchase_rate(f),
        quality.qa_basket_distribution(f),
        quality.qa_quantity(f),
        quality.qa_date_range(f, dims.dim_date),
    ):
        got = rows(one_null_row)
        assert len(got) == 1 and all(v is None for v in got[0])
    assert rows(quality.qa_revenue_reconciliation(f)) == [(0, 0)]
    assert rows(quality.qa_missing_dates(f)) == [(0, 0)]
    assert rows(quality.qa_null_rates(f)) == [
        (c, 0, 0, None) for c in ("order_id", "product_id", "customer_id", "order_date_id")
    ]
    assert quality.qa_suspicious_prices(f).count() == 0
    assert kpis.kpi_weekly_active_customers(f, dims.dim_date).count() == 0
    assert kpis.kpi_revenue_by_department(f, dims.dim_product).count() == 0


def test_cards_on_an_empty_fact(spark):
    cards = rows(dashboard.dashboard_kpi_cards(empty_fact(spark)))
    assert cards == [(None, 0, None, None, None)]
