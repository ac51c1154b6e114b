"""One entry function per published query: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the landed tables as Parquet (``shop_orders.parquet``,
``basket_lines.parquet``, ``products.parquet``, ``aisles.parquet``,
``departments.parquet``, ``base_prices.parquet``).  Read-only jobs build the
mart lazily from the sources, so every result reflects the tables as they are
now; jobs that store tables write them to a warehouse below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketmart.operators import (
    activity,
    affinity,
    approximate,
    behaviour,
    clean_fact,
    dashboard,
    dimensions,
    facts,
    growth,
    kpis,
    next_basket,
    quality,
    restatement,
)
from basketmart.operators.headers import current_order_headers, merge_headers
from basketmart.plans import packs
from basketmart.plans.mart import Mart, build_mart_frames, read_mart, row_counts
from basketmart.plans.mart import build_mart as build_and_store_mart
from basketmart.session import apply_recommended_conf, ensure_checkpoint_dir, warehouse_for
from basketmart.sources.storage import Warehouse, enforce_primary_key, publish_view
from basketmart.sources.tables import RawTables, read_raw_table, read_raw_tables


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    apply_recommended_conf(spark)
    return read_raw_tables(spark, source_dir)


def _mart(spark: SparkSession, source_dir: str) -> Mart:
    return build_mart_frames(spark, _raw(spark, source_dir))


def _headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_order_headers(_raw(spark, source_dir).shop_orders)


def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    ensure_checkpoint_dir(spark)
    return Warehouse(spark, warehouse_for(spark, source_dir))


# --- mart build --------------------------------------------------------------


def upsert_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the landed header copies into the stored ``stg.order_headers`` table.

    The newest copy of each order wins and an older copy never replaces a
    newer one, so rerunning the merge changes nothing.
    """
    warehouse = _warehouse(spark, source_dir)
    landed = _raw(spark, source_dir).shop_orders
    if warehouse.exists("stg", "order_headers"):
        merged = merge_headers(warehouse.read("stg", "order_headers"), landed)
    else:
        merged = current_order_headers(landed)
    # Cut the lineage to the stored table before replacing it.
    return warehouse.save(merged.checkpoint(eager=True), "stg", "order_headers")


def build_stg_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage basket lines with their current header and store ``stg.stg_order_lines``."""
    return _warehouse(spark, source_dir).save(_mart(spark, source_dir).stg_order_lines, "stg", "stg_order_lines")


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and store the calendar ``mart.dim_date``."""
    calendar = enforce_primary_key(_mart(spark, source_dir).dim_date, ["date_id"])
    return _warehouse(spark, source_dir).save(calendar, "mart", "dim_date")


def build_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the flattened catalogue ``mart.dim_product``."""
    return _warehouse(spark, source_dir).save(_mart(spark, source_dir).dim_product, "mart", "dim_product")


def build_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the customer dimension ``mart.dim_customer``."""
    return _warehouse(spark, source_dir).save(_mart(spark, source_dir).dim_customer, "mart", "dim_customer")


def kpi_customer_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days since each customer's last order, in buckets, to see who drifts away."""
    end = dimensions.calendar_end(read_raw_table(spark, source_dir, "shop_orders"))
    return dimensions.customer_recency(_headers(spark, source_dir), end)


def build_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact ``mart.fact_orders``."""
    return _warehouse(spark, source_dir).save(_mart(spark, source_dir).fact_orders, "mart", "fact_orders")


def build_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the whole mart; one row per table with its row count."""
    return build_and_store_mart(spark, _raw(spark, source_dir), _warehouse(spark, source_dir))


def _stored_mart(spark: SparkSession, source_dir: str) -> tuple[Mart, Warehouse]:
    warehouse = _warehouse(spark, source_dir)
    build_and_store_mart(spark, _raw(spark, source_dir), warehouse)
    return read_mart(warehouse), warehouse


def run_kpi_pack(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the mart, then compute and store the eleven KPI tables."""
    mart, warehouse = _stored_mart(spark, source_dir)
    return packs.run_kpi_pack(spark, mart, warehouse)


def run_qa_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the mart, then store every check's evidence and the verdicts."""
    mart, warehouse = _stored_mart(spark, source_dir)
    return packs.run_qa_suite(spark, mart, warehouse)


def enforce_dim_date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar, after proving its ``date_id`` key is non-NULL and unique."""
    return enforce_primary_key(_mart(spark, source_dir).dim_date, ["date_id"])


def calendar_month_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the month view of the calendar as ``v_date_month``."""
    return publish_view(dimensions.calendar_month_view(_mart(spark, source_dir).dim_date), "v_date_month")


def calendar_week_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the ISO week view of the calendar as ``v_date_week``."""
    return publish_view(dimensions.calendar_week_view(_mart(spark, source_dir).dim_date), "v_date_week")


def publish_calendar_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the calendar and publish its month and week views for every session of the catalogue."""
    build_dim_date(spark, source_dir)
    warehouse = _warehouse(spark, source_dir)
    views = {
        "v_date_month": warehouse.save_view("mart", "v_date_month", "dim_date", dimensions.MONTH_VIEW_COLUMNS),
        "v_date_week": warehouse.save_view("mart", "v_date_week", "dim_date", dimensions.WEEK_VIEW_COLUMNS),
    }
    return row_counts(spark, views, "view_name")


def build_clean_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the rows that pass every check as ``mart.fact_clean``, the others with a reason as ``mart.fact_rejected``.

    ``mart.fact_orders`` stays as it is.
    """
    raw, warehouse = _raw(spark, source_dir), _warehouse(spark, source_dir)
    m = build_mart_frames(spark, raw)
    prices = facts.product_unit_prices(m.dim_product, raw.base_prices)
    fact = facts.fact_orders(m.stg_order_lines, prices, carry=["line_ingested_at"])
    # Checked once, then written to two tables.
    checked = clean_fact.checked_fact(fact, m.dim_product, m.dim_date).checkpoint()
    warehouse.save(checked.where("reason IS NOT NULL"), "mart", "fact_rejected")
    return warehouse.save(checked.where("reason IS NULL").drop("reason"), "mart", "fact_clean")


def assign_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Synthetic order dates of the current headers."""
    return facts.assign_order_dates(_headers(spark, source_dir))


def assign_order_dates_by_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order dates from the placement time of the current headers."""
    return facts.assign_order_dates_by_timestamp(_headers(spark, source_dir))


def product_unit_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulated unit price of every dimension product."""
    raw = _raw(spark, source_dir)
    products = dimensions.dim_product(raw.products, raw.aisles, raw.departments)
    return facts.product_unit_prices(products, raw.base_prices)


def validate_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store rejected catalogue rows as ``raw.catalogue_quarantine`` and return them."""
    raw = _raw(spark, source_dir)
    rejected = dimensions.validate_catalogue(raw.products, raw.aisles, raw.departments, raw.base_prices)
    return _warehouse(spark, source_dir).save(rejected, "raw", "catalogue_quarantine")


# --- KPIs --------------------------------------------------------------------


def kpi_total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total simulated revenue over every fact row."""
    return kpis.kpi_total_revenue(_mart(spark, source_dir).fact_orders)


def kpi_total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct orders with at least one fact row."""
    return kpis.kpi_total_orders(_mart(spark, source_dir).fact_orders)


def kpi_avg_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue per distinct order (unrounded)."""
    return kpis.kpi_avg_order_value(_mart(spark, source_dir).fact_orders)


def kpi_avg_basket_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean distinct products per order, rounded half away from zero to 2 places."""
    return kpis.kpi_avg_basket_size(_mart(spark, source_dir).fact_orders)


def kpi_avg_basket_size_unrounded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean distinct products per order, unrounded."""
    return kpis.kpi_avg_basket_size_unrounded(_mart(spark, source_dir).fact_orders)


def kpi_repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of purchasing customers with two or more distinct orders."""
    return kpis.kpi_repeat_purchase_rate(_mart(spark, source_dir).fact_orders)


def kpi_revenue_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per department name, largest first, for department tracking."""
    m = _mart(spark, source_dir)
    return kpis.kpi_revenue_by_department(m.fact_orders, m.dim_product)


def kpi_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 products by revenue with their distinct order counts, for merchandising."""
    m = _mart(spark, source_dir)
    return kpis.kpi_top_products(m.fact_orders, m.dim_product)


def kpi_top_product_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 product names by revenue; products sharing a name merge."""
    m = _mart(spark, source_dir)
    return kpis.kpi_top_product_names(m.fact_orders, m.dim_product)


def kpi_weekly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct purchasing customers per Monday-starting week."""
    m = _mart(spark, source_dir)
    return kpis.kpi_weekly_active_customers(m.fact_orders, m.dim_date)


def kpi_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily, weekly and monthly active customers, merged from one stored bitmap per day."""
    m, warehouse = _mart(spark, source_dir), _warehouse(spark, source_dir)
    days = warehouse.save(activity.customer_days(m.fact_orders), "mart", "customer_days")
    return activity.active_customers_by_period(days, m.dim_date)


def explain_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, and its change split by new, returning, growing, shrinking and lost customers."""
    ensure_checkpoint_dir(spark)
    raw = _raw(spark, source_dir)
    m = build_mart_frames(spark, raw)
    prices = facts.product_unit_prices(m.dim_product, raw.base_prices)
    return growth.explain_revenue_growth(facts.fact_orders(m.stg_order_lines, prices, carry=["order_ts"]))


def kpi_monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and orders with change against the previous month that has orders."""
    m = _mart(spark, source_dir)
    return kpis.kpi_monthly_revenue_growth(m.fact_orders, m.dim_date)


def kpi_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohort retention with the month offset wrapping after twelve months."""
    m = _mart(spark, source_dir)
    return kpis.kpi_cohort_retention(m.fact_orders, m.dim_date)


def kpi_cohort_retention_elapsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohort retention by true elapsed months."""
    m = _mart(spark, source_dir)
    return kpis.kpi_cohort_retention_elapsed(m.fact_orders, m.dim_date)


def kpi_orders_per_active_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly distinct orders, active customers and orders per active customer."""
    m = _mart(spark, source_dir)
    return kpis.kpi_orders_per_active_customer(m.fact_orders, m.dim_date)


def kpi_weekly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One weekly review row: revenue, orders, actives, order value, basket size."""
    m = _mart(spark, source_dir)
    return kpis.kpi_weekly_scorecard(m.fact_orders, m.dim_date)


def kpi_department_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders per department and month, for trend tracking."""
    m = _mart(spark, source_dir)
    return kpis.kpi_department_monthly_revenue(m.fact_orders, m.dim_product, m.dim_date)


def top_products_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest-revenue products inside each department."""
    m = _mart(spark, source_dir)
    return kpis.top_products_by_department(m.fact_orders, m.dim_product)


# --- dashboard ----------------------------------------------------------------


def dashboard_kpi_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the KPI cards and store them as ``dashboard.kpi_cards``."""
    cards = dashboard.dashboard_kpi_cards(_mart(spark, source_dir).fact_orders)
    return _warehouse(spark, source_dir).save(cards, "dashboard", "kpi_cards")


def dashboard_trend(spark: SparkSession, source_dir: str, grain: str = "month") -> DataFrame:
    """Compute the trend feed and store it as ``dashboard.trend_<grain>``."""
    m = _mart(spark, source_dir)
    trend = dashboard.dashboard_trend(m.fact_orders, m.dim_date, grain)
    return _warehouse(spark, source_dir).save(trend, "dashboard", f"trend_{grain}").orderBy("period_start")


def dashboard_trend_by_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, orders and customers by real placement date."""
    raw = _raw(spark, source_dir)
    headers = current_order_headers(raw.shop_orders)
    m = build_mart_frames(spark, raw, headers=headers)
    return dashboard.dashboard_trend_by_order_date(
        m.fact_orders, facts.assign_order_dates_by_timestamp(headers)
    )


# --- behaviour ----------------------------------------------------------------


def orders_by_dow_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and customer counts per weekday and hour of the current headers."""
    return behaviour.orders_by_dow_hour(_headers(spark, source_dir))


def customer_order_cadence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of days since the prior order over the current headers."""
    return behaviour.customer_order_cadence(_headers(spark, source_dir))


def product_reorder_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: lines, flagged lines, repeat-purchase lines and their rate."""
    return behaviour.product_reorder_rate(_mart(spark, source_dir).fact_orders)


def reorder_rate_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of repeat purchases per department."""
    m = _mart(spark, source_dir)
    return behaviour.reorder_rate_by_department(m.fact_orders, m.dim_product)


# --- data quality ---------------------------------------------------------------


def qa_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grain check: (order, product) pairs that occur more than once in the fact."""
    return quality.qa_grain(_mart(spark, source_dir).fact_orders)


def qa_null_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null profile of the fact's order, product, customer and date keys."""
    return quality.qa_null_rates(_mart(spark, source_dir).fact_orders)


def qa_orphan_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact product keys missing from the product dimension, with row counts."""
    m = _mart(spark, source_dir)
    return quality.qa_orphan_products(m.fact_orders, m.dim_product)


def qa_orphan_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact customer keys missing from the customer dimension, with row counts."""
    m = _mart(spark, source_dir)
    return quality.qa_orphan_customers(m.fact_orders, m.dim_customer)


def qa_orphan_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact date keys missing from the calendar, with row counts."""
    m = _mart(spark, source_dir)
    return quality.qa_orphan_dates(m.fact_orders, m.dim_date)


def qa_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose revenue is missing or is not quantity times unit price."""
    return quality.qa_revenue_reconciliation(_mart(spark, source_dir).fact_orders)


def qa_suspicious_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 100 fact rows with a missing or non-positive price or revenue."""
    return quality.qa_suspicious_prices(_mart(spark, source_dir).fact_orders)


def qa_basket_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Min, interpolated p50/p90/p99 and max of distinct products per order."""
    return quality.qa_basket_distribution(_mart(spark, source_dir).fact_orders)


def qa_large_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with more than 100 distinct products, largest first, at most 100."""
    return quality.qa_large_baskets(_mart(spark, source_dir).fact_orders)


def qa_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity profile of the fact (passes when quantity is always 1)."""
    return quality.qa_quantity(_mart(spark, source_dir).fact_orders)


def qa_missing_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows, and those without a date key."""
    return quality.qa_missing_dates(_mart(spark, source_dir).fact_orders)


def qa_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last calendar date that has fact rows."""
    m = _mart(spark, source_dir)
    return quality.qa_date_range(m.fact_orders, m.dim_date)


def qa_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One verdict row per data-quality check: violations and pass, warn, fail or info."""
    ensure_checkpoint_dir(spark)
    m = _mart(spark, source_dir)
    # The checks read the fact several times, so it is built and written once.
    return quality.qa_report(m.fact_orders.checkpoint(), m.dim_product, m.dim_customer, m.dim_date)


def qa_reorder_flag_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines whose source reorder flag disagrees with the customer's history."""
    return quality.qa_reorder_flag_consistency(_mart(spark, source_dir).fact_orders)


def qa_orphan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket lines whose order has no header, per order (dropped by staging)."""
    raw = _raw(spark, source_dir)
    return quality.qa_orphan_lines(raw.shop_orders, raw.basket_lines)


def qa_orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current headers that no basket line refers to (dropped by staging)."""
    raw = _raw(spark, source_dir)
    return quality.qa_orders_without_lines(current_order_headers(raw.shop_orders), raw.basket_lines)


def qa_duplicate_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated rows and repeated keys in the three growing landing tables."""
    raw = _raw(spark, source_dir)
    return quality.qa_duplicate_raw_rows(raw.shop_orders, raw.basket_lines, raw.products)


def qa_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing day: headers and lines landing more than a day after the order."""
    raw = _raw(spark, source_dir)
    return quality.qa_late_arrivals(raw.shop_orders, raw.basket_lines, current_order_headers(raw.shop_orders))


def qa_header_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current headers whose weekday or hour disagrees with their placement time."""
    return quality.qa_header_consistency(_headers(spark, source_dir))


def qa_catalogue_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names that collide once case and edge white space are ignored."""
    return quality.qa_catalogue_names(_raw(spark, source_dir).products)


# --- customers and baskets -------------------------------------------------------


def kpi_weekly_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly revenue and orders as known at the week's close and as they stand now."""
    raw = _raw(spark, source_dir)
    products = dimensions.dim_product(raw.products, raw.aisles, raw.departments)
    prices = facts.product_unit_prices(products, raw.base_prices)
    return restatement.kpi_weekly_restatement(raw.shop_orders, raw.basket_lines, prices)


def replay_weekly_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPI cards and main check counts as each Monday's review found them; stored as ``mart.weekly_reviews``.

    A review knows the rows that landed before its Monday, 00:00 UTC.
    """
    raw = _raw(spark, source_dir)
    products = dimensions.dim_product(raw.products, raw.aisles, raw.departments)
    prices = facts.product_unit_prices(products, raw.base_prices)
    reviews = restatement.weekly_reviews(raw.shop_orders, raw.basket_lines, prices)
    return _warehouse(spark, source_dir).save(reviews, "mart", "weekly_reviews").orderBy("review_date")


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs found in at least 20 baskets, with confidence and lift."""
    raw = _raw(spark, source_dir)
    ensure_checkpoint_dir(spark)
    stg = facts.stg_order_lines(current_order_headers(raw.shop_orders), raw.basket_lines)
    products = dimensions.dim_product(raw.products, raw.aisles, raw.departments)
    return affinity.products_bought_together(affinity.basket_products(stg, products).checkpoint())


def predict_next_basket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each product a customer bought before is in the last order, beside what happened.

    Learns from each customer's second-last order.  Also stores
    ``mart.next_basket``, the chances for every customer's coming order learned
    from all orders, and ``mart.next_basket_quality``, the log loss reached and
    that of a constant share.
    """
    raw, warehouse = _raw(spark, source_dir), _warehouse(spark, source_dir)
    stg = facts.stg_order_lines(current_order_headers(raw.shop_orders), raw.basket_lines)
    bought = next_basket.purchases(stg).checkpoint()
    earlier, last = next_basket.split_last_order(bought)
    before, second_last = next_basket.split_last_order(earlier)
    model = next_basket.train(next_basket.labelled(next_basket.history_features(before), second_last).checkpoint())
    tested = next_basket.labelled(next_basket.history_features(earlier), last).checkpoint()
    predicted = next_basket.with_probability(model, tested)
    warehouse.save(next_basket.log_loss(predicted), "mart", "next_basket_quality")
    coming = next_basket.with_probability(next_basket.train(tested), next_basket.history_features(bought))
    warehouse.save(coming.select("customer_id", "product_id", "probability"), "mart", "next_basket")
    return predicted.select("customer_id", "product_id", "bought", "probability")


# --- approximate ------------------------------------------------------------------


def approx_weekly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly active customers estimated with HyperLogLog (within 5%)."""
    m = _mart(spark, source_dir)
    return approximate.approx_weekly_active_customers(m.fact_orders, m.dim_date)


def approx_basket_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket-size percentiles with a rank error of at most 1/10000."""
    return approximate.approx_basket_percentiles(_mart(spark, source_dir).fact_orders)


def approx_distinct_customers_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per department from merged HyperLogLog sketches."""
    m = _mart(spark, source_dir)
    return approximate.approx_distinct_customers_by_department(m.fact_orders, m.dim_product)


def approx_heavy_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products in at least 1% of basket lines, from one frequent-items pass."""
    return approximate.approx_heavy_products(_raw(spark, source_dir).basket_lines)
