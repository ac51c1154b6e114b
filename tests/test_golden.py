"""Known answers on the hand-built golden tables, row order included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketmart.operators import activity, dashboard, dimensions, facts, growth, kpis, quality
from basketmart.operators.headers import current_order_headers
from basketmart.plans.catalogue import apply_catalogue
from basketmart.plans.mart import build_mart, build_mart_frames, read_mart
from basketmart.sources.storage import Warehouse
from tests.fixtures import golden_raw

D = dt.date


@pytest.fixture(scope="module")
def mart(spark):
    return build_mart_frames(spark, golden_raw(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimensions_and_fact_sizes(mart):
    assert mart.dim_product.count() == 5
    assert mart.fact_orders.count() == 12
    assert mart.stg_order_lines.where("order_id = 999").count() == 0
    assert sorted(rows(mart.dim_customer)) == [
        (1, 4, 1, 366, 334.0),
        (2, 2, 1, 4, 3.0),
        (3, 2, 32, 33, 1.0),
    ]


def test_prices_are_exact(mart):
    prices = dict(rows(mart.fact_orders.select("product_id", "unit_price").distinct()))
    assert prices == {
        1: Decimal("2.1000"),
        2: Decimal("2.2000"),
        5: Decimal("3.9900"),
        6: Decimal("2.1000"),
        9: Decimal("4.7880"),
    }


def test_scalar_kpis(mart):
    f = mart.fact_orders
    assert rows(kpis.kpi_total_revenue(f)) == [(Decimal("36.4460"),)]
    assert rows(kpis.kpi_total_orders(f)) == [(7,)]
    assert rows(kpis.kpi_avg_order_value(f))[0][0] == pytest.approx(36.446 / 7)
    assert rows(kpis.kpi_avg_basket_size(f)) == [(Decimal("1.71"),)]
    assert rows(kpis.kpi_avg_basket_size_unrounded(f))[0][0] == pytest.approx(12 / 7)
    assert rows(kpis.kpi_repeat_purchase_rate(f))[0][0] == pytest.approx(2 / 3)


def test_weekly_kpis(mart):
    weeks = [D(2014, 12, 29), D(2015, 1, 5), D(2015, 1, 26), D(2015, 12, 28)]
    assert rows(kpis.kpi_weekly_active_customers(mart.fact_orders, mart.dim_date)) == list(
        zip(weeks, [2, 1, 2, 1])
    )
    assert rows(kpis.kpi_orders_per_active_customer(mart.fact_orders, mart.dim_date)) == list(
        zip(weeks, [2, 1, 2, 1], [3, 1, 2, 1], [1.5, 1.0, 1.0, 1.0])
    )


def test_department_and_product_rankings(mart):
    f, p = mart.fact_orders, mart.dim_product
    assert rows(kpis.kpi_revenue_by_department(f, p)) == [
        ("dairy", Decimal("21.5460")),
        ("produce", Decimal("14.9000")),
    ]
    assert rows(kpis.kpi_top_products(f, p)) == [
        (5, "Milk", Decimal("11.9700"), 3),
        (9, "Milk", Decimal("9.5760"), 2),
        (1, "Apple", Decimal("8.4000"), 4),
        (2, "Pear", Decimal("4.4000"), 2),
        (6, '9" Pie, Apple', Decimal("2.1000"), 1),
    ]
    names = rows(kpis.kpi_top_product_names(f, p))
    assert len(names) == 4
    assert names[0] == ("Milk", Decimal("21.5460"), 4)


def test_monthly_growth_skips_gap_months(mart):
    got = rows(kpis.kpi_monthly_revenue_growth(mart.fact_orders, mart.dim_date))
    assert [r[:4] for r in got] == [
        (D(2015, 1, 1), Decimal("19.3780"), 4, None),
        (D(2015, 2, 1), Decimal("14.9680"), 2, Decimal("-4.4100")),
        (D(2016, 1, 1), Decimal("2.1000"), 1, Decimal("-12.8680")),
    ]
    assert got[0][4] is None
    assert got[1][4] == pytest.approx(-4.41 / 19.378)
    assert got[2][4] == pytest.approx(-12.868 / 14.968)


def test_cohorts_elapsed_and_wrapped(mart):
    elapsed = rows(kpis.kpi_cohort_retention_elapsed(mart.fact_orders, mart.dim_date))
    assert elapsed == [
        (D(2015, 1, 1), 0, 2, 2, 1.0),
        (D(2015, 1, 1), 1, 1, 2, 0.5),
        (D(2015, 1, 1), 12, 1, 2, 0.5),
        (D(2015, 2, 1), 0, 1, 1, 1.0),
    ]
    wrapped = rows(kpis.kpi_cohort_retention(mart.fact_orders, mart.dim_date))
    assert wrapped == [
        (D(2015, 1, 1), 0, 2, 2, 1.0),
        (D(2015, 1, 1), 0, 1, 2, 0.5),
        (D(2015, 1, 1), 1, 1, 2, 0.5),
        (D(2015, 2, 1), 0, 1, 1, 1.0),
    ]


def test_clean_checks(mart):
    f = mart.fact_orders
    for evidence in (
        quality.qa_grain(f),
        quality.qa_orphan_products(f, mart.dim_product),
        quality.qa_orphan_customers(f, mart.dim_customer),
        quality.qa_orphan_dates(f, mart.dim_date),
        quality.qa_suspicious_prices(f),
        quality.qa_large_baskets(f),
    ):
        assert evidence.count() == 0
    assert rows(quality.qa_basket_distribution(f)) == [(1, 2.0, pytest.approx(2.4), pytest.approx(2.94), 3)]
    assert rows(quality.qa_date_range(f, mart.dim_date)) == [(D(2015, 1, 1), D(2016, 1, 1))]
    report = dict((c, s) for c, _, s in rows(quality.qa_report(f, mart.dim_product, mart.dim_customer, mart.dim_date)))
    assert report["Q5a"] == "info" and report["Q7b"] == "info"
    assert all(status == "pass" for check, status in report.items() if check not in ("Q5a", "Q7b"))


def test_cards_equal_the_kpis(mart):
    f = mart.fact_orders
    cards = rows(dashboard.dashboard_kpi_cards(f))[0]
    assert cards[0] == Decimal("36.4460")
    assert cards[1] == 7
    assert cards[2] == pytest.approx(36.446 / 7)
    assert cards[3] == Decimal("1.71")
    assert cards[4] == pytest.approx(2 / 3)


def test_trend_grains(mart):
    f, d = mart.fact_orders, mart.dim_date
    months = rows(dashboard.dashboard_trend(f, d, "month"))
    assert [(r[0], r[2]) for r in months] == [(D(2015, 1, 1), 4), (D(2015, 2, 1), 2), (D(2016, 1, 1), 1)]
    weeks = rows(dashboard.dashboard_trend(f, d, "week"))
    assert [r[0] for r in weeks] == [D(2014, 12, 29), D(2015, 1, 5), D(2015, 1, 26), D(2015, 12, 28)]
    with pytest.raises(ValueError):
        dashboard.dashboard_trend(f, d, "year")


def test_reorder_flag_against_history(mart):
    # Customer 1 buys product 1 again in orders 101 and 103 and product 5
    # again in order 102; the golden lines all carry reordered = 0.
    got = rows(quality.qa_reorder_flag_consistency(mart.fact_orders))
    assert got == [(12, 0, 3, 0, 3)]


def test_week_and_month_labels(mart):
    from basketmart.operators.dimensions import calendar_month_view, calendar_week_view

    weeks = {r["date"]: (r["week_start"], r["iso_year_week"]) for r in calendar_week_view(mart.dim_date).collect()}
    assert weeks[D(2015, 1, 1)] == (D(2014, 12, 29), "2015-01")
    assert weeks[D(2016, 1, 1)] == (D(2015, 12, 28), "2015-53")
    assert weeks[D(2016, 12, 31)][1] == "2016-52"
    months = {r["date"]: (r["month_start"], r["month_yyyy_mm"]) for r in calendar_month_view(mart.dim_date).collect()}
    assert months[D(2015, 2, 14)] == (D(2015, 2, 1), "2015-02")


def test_catalogue_rejects_complement_the_product_dimension(spark, mart):
    from basketmart.operators.dimensions import validate_catalogue

    raw = golden_raw(spark)
    rejected = validate_catalogue(raw.products, raw.aisles, raw.departments, raw.base_prices)
    assert rows(rejected) == [(7, 99, 1, "unknown_aisle")]
    dropped = rejected.where("reason IN ('unknown_aisle', 'unknown_department')").select("product_id")
    kept = raw.products.select("product_id").distinct().join(dropped, "product_id", "left_anti")
    assert sorted(rows(kept)) == sorted(rows(mart.dim_product.select("product_id")))


def test_customer_recency_and_a_far_off_order_date(spark):
    # Made-up headers: two customers, one without any placement time, one with a date far in the future.
    rows = [(1, 1, dt.datetime(2016, 12, 31, 23)), (2, 1, dt.datetime(2016, 1, 5)), (3, 2, dt.datetime(2016, 11, 30)), (4, 3, None), (5, None, None)]
    headers = spark.createDataFrame(rows, "order_id long, user_id long, order_ts timestamp_ntz")
    found = sorted(tuple(r) for r in dimensions.customer_recency(headers, dt.date(2016, 12, 31)).collect())
    assert found == [
        (1, dt.date(2016, 12, 31), 0, 0),
        (2, dt.date(2016, 11, 30), 31, 30),
        (3, None, None, None),
    ]
    assert dimensions.dim_date(spark, end=dt.date(2999, 12, 31)).count() == (dt.date(2999, 12, 31) - dt.date(2015, 1, 1)).days + 1


def test_no_order_number_stops_the_mart(spark):
    raw = golden_raw(spark)
    # Made-up damage: order numbers that stand for days no date can hold.
    number = F.when(F.col("order_id") == 101, 3_000_000).when(F.col("order_id") == 102, 2**31 - 1).otherwise(F.col("order_number"))
    damaged = raw.with_tables(shop_orders=raw.shop_orders.withColumn("order_number", number.cast("int")))
    mart = build_mart_frames(spark, damaged)
    assert rows(kpis.kpi_total_revenue(mart.fact_orders)) == rows(kpis.kpi_total_revenue(build_mart_frames(spark, raw).fact_orders))
    assert mart.dim_date.agg(F.max("date")).first()[0] == D(2016, 12, 31)
    assert sorted(rows(quality.qa_orphan_dates(mart.fact_orders, mart.dim_date))) == [(3_000_000, 1), (2**31 - 1, 2)]
    dates = dict(facts.assign_order_dates(current_order_headers(damaged.shop_orders)).select("order_id", "order_date").collect())
    assert dates[101] is None and dates[102] is None and dates[100] == D(2015, 1, 1)


def test_the_calendar_is_only_built_where_it_is_used(spark):
    mart = build_mart_frames(spark, golden_raw(spark))
    assert "dim_date" not in vars(mart)
    assert mart.dim_date.count() == 731 and "dim_date" in vars(mart)


def test_catalogue_update_reprices_the_stored_fact(spark, tmp_path):
    raw, warehouse = golden_raw(spark), Warehouse(spark, str(tmp_path))
    build_mart(spark, raw, warehouse)
    # A made-up update: apples move to the dearer department, pears leave the catalogue, the ghost gets a known aisle.
    moved = F.when(F.col("product_id") == 1, 2).otherwise(F.col("department_id"))
    aisle = F.when(F.col("product_id") == 7, 10).otherwise(F.col("aisle_id"))
    products = raw.products.where("product_id <> 2").withColumn("department_id", moved).withColumn("aisle_id", aisle)
    updated = raw.with_tables(products=products)
    before = kpis.kpi_total_revenue(warehouse.read("mart", "fact_orders")).first()[0]
    changes = apply_catalogue(updated, warehouse)
    assert sorted(rows(changes)) == [
        (1, Decimal("2.1000"), Decimal("4.1895"), 4, Decimal("8.3580")),
        (2, Decimal("2.2000"), None, 2, Decimal("-4.4000")),
    ]
    expected = build_mart_frames(spark, updated)
    stored = read_mart(warehouse)
    for name in ("fact_orders", "dim_product"):
        assert sorted(rows(getattr(stored, name)), key=str) == sorted(rows(getattr(expected, name)), key=str)
    assert kpis.kpi_total_revenue(stored.fact_orders).first()[0] - before == Decimal("3.9580")
    assert apply_catalogue(updated, warehouse).count() == 0


def test_active_customers_per_period_and_a_later_day(spark, mart, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    earlier, later = (mart.fact_orders.where(f"order_date_id {side} 33") for side in ("<", ">="))
    warehouse.save_partitions(activity.customer_days(earlier), "mart", "customer_days", "order_date_id")
    files = set(tmp_path.rglob("*.parquet"))
    days = warehouse.save_partitions(activity.customer_days(later), "mart", "customer_days", "order_date_id")
    # The days stored before are not written again.
    assert files < set(tmp_path.rglob("*.parquet"))
    weekly = activity.active_customers(days, mart.dim_date, "week").orderBy("period_start")
    assert rows(weekly) == rows(kpis.kpi_weekly_active_customers(mart.fact_orders, mart.dim_date))
    # Orders 100 and 200 (days 1), 201 and 101 (days 4 and 5) and 102 and 300 (day 32); 103 a year later.
    monthly = activity.active_customers(days, mart.dim_date, "month").orderBy("period_start")
    assert rows(monthly) == [(D(2015, 1, 1), 2), (D(2015, 2, 1), 2), (D(2016, 1, 1), 1)]


def test_growth_is_split_by_what_customers_did(spark):
    # Made-up revenue: 1 spends more, then leaves and comes back; 2 spends less; 3 is new; no customer counts as one.
    month = {m: dt.datetime(2015, m, 9) for m in (1, 2, 4, 5)}
    spent = [(1, 1, 10), (2, 1, 8), (1, 2, 15), (2, 2, 5), (3, 2, 4), (None, 2, 1), (2, 4, 5), (None, 4, None), (1, 5, 7)]
    fact = [(customer, month[m], None if revenue is None else Decimal(revenue)) for customer, m, revenue in spent]
    fact.append((1, None, Decimal(99)))
    found = growth.explain_revenue_growth(spark.createDataFrame(fact, "customer_id long, order_ts timestamp_ntz, revenue decimal(18,4)"))
    assert [tuple(map(float, row[1:])) for row in found.collect()] == [
        (18, 18, 0, 0, 0, 0),
        (25, 5, 0, 5, -3, 0),
        (5, 0, 0, 0, -1, -19),
        (7, 0, 7, 0, 0, -5),
    ]


def test_cohorts_over_more_months_than_one_number_marks(spark):
    calendar = dimensions.dim_date(spark, end=D(2031, 12, 31))
    # Made-up orders: one customer on the first day and more than ten years later, one only later.
    fact = spark.createDataFrame([(1, 1), (1, 4000), (1, 4001), (2, 4000), (None, 5)], "customer_id long, order_date_id int")
    found = kpis.kpi_cohort_retention_elapsed(fact, calendar).collect()
    assert [(r[0], r[1], r[2], r[3]) for r in found] == [(D(2015, 1, 1), 0, 1, 1), (D(2015, 1, 1), 131, 1, 1), (D(2025, 12, 1), 0, 1, 1)]
