"""The KPI pack: revenue, orders, baskets, customers, products, growth, cohorts.

Each KPI is a function of the fact (and, where named, a dimension) returning a
small DataFrame.  Aggregations push partial work to the map side.  Where only
totals per product are needed, the fact is reduced before it meets the product
dimension; top product names and department months join its rows, and adaptive
execution splits a hot product there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmart.functions.columns import half_up_2dp, month_start, ratio, week_start
from basketmart.operators.joins import broadcast_if_bounded, broadcast_products

MONEY_SUM = "decimal(28,4)"
# Months that one 64-bit number can mark.
MONTHS_PER_SPAN = 60


def _money_sum(col: str = "revenue") -> F.Column:
    return F.sum(col).cast(MONEY_SUM)


def dated_fact(fact: DataFrame, dim_date_df: DataFrame, *columns: str) -> DataFrame:
    """Fact rows that have a calendar date, with the calendar ``date`` attached.

    The calendar is bounded by its day span and broadcast after a size check;
    rows whose date key is NULL or outside the calendar drop out.
    """
    calendar = broadcast_if_bounded(dim_date_df.select(F.col("date_id").alias("order_date_id"), "date"))
    return fact.select("order_date_id", *columns).join(calendar, "order_date_id", "inner")


def basket_sizes(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL products per order (a NULL order forms one basket)."""
    return fact.groupBy("order_id").agg(F.countDistinct("product_id").alias("items"))


def kpi_total_revenue(fact: DataFrame) -> DataFrame:
    """Exact sum of revenue over all fact rows; NULL when nothing is priced."""
    return fact.agg(_money_sum().alias("total_revenue"))


def kpi_total_orders(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL orders in the fact."""
    return fact.agg(F.countDistinct("order_id").alias("total_orders"))


def kpi_avg_order_value(fact: DataFrame) -> DataFrame:
    """Total revenue divided by distinct orders, as an unrounded double."""
    return fact.agg(ratio(F.sum("revenue"), F.countDistinct("order_id")).alias("avg_order_value"))


def _basket_totals(fact: DataFrame) -> DataFrame:
    return basket_sizes(fact).agg(
        F.sum("items").alias("item_total"), F.count(F.lit(1)).alias("basket_count")
    )


def kpi_avg_basket_size(fact: DataFrame) -> DataFrame:
    """Mean distinct products per order, rounded half away from zero to 2 places."""
    return _basket_totals(fact).select(
        half_up_2dp("item_total", "basket_count").alias("avg_basket_size")
    )


def kpi_avg_basket_size_unrounded(fact: DataFrame) -> DataFrame:
    """Mean distinct products per order, unrounded."""
    return _basket_totals(fact).select(ratio("item_total", "basket_count").alias("avg_basket_size"))


def _orders_per_customer(fact: DataFrame) -> DataFrame:
    # The distinct (customer, order) pairs are shuffled on both columns, so
    # even a customer holding a large share of rows is spread over tasks.
    return fact.groupBy("customer_id").agg(F.countDistinct("order_id").alias("orders"))


def kpi_repeat_purchase_rate(fact: DataFrame, min_orders: int = 2) -> DataFrame:
    """Share of customer groups (NULL is one group) with at least ``min_orders`` orders."""
    return _orders_per_customer(fact).agg(
        ratio(F.count_if(F.col("orders") >= min_orders), F.count(F.lit(1))).alias(
            "repeat_purchase_rate"
        )
    )


def _product_revenue(fact: DataFrame) -> DataFrame:
    # One row per product after map-side partial aggregation; the hot product
    # arrives as one partial row per task, not as its raw lines.
    return fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("revenue").alias("revenue")
    )


def kpi_revenue_by_department(fact: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """Revenue per department name as stored, largest first (NULL first)."""
    products = dim_product_df.select("product_id", "department")
    return (
        _product_revenue(fact)
        .join(products, "product_id", "inner")
        .groupBy("department")
        .agg(_money_sum().alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("department").asc_nulls_last())
    )


def kpi_top_products(fact: DataFrame, dim_product_df: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` products by revenue with distinct order counts.

    Ties are broken by ``product_id``; the final ordering is a top-k
    (``TakeOrderedAndProject``), never a full sort.
    """
    per_product = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("revenue").alias("revenue"), F.countDistinct("order_id").alias("orders_cnt"))
    )
    return (
        per_product.join(dim_product_df.select("product_id", "product_name"), "product_id", "inner")
        .select(
            "product_id",
            "product_name",
            F.col("revenue").cast(MONEY_SUM).alias("revenue"),
            "orders_cnt",
        )
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("product_id").asc())
        .limit(n)
    )


def kpi_top_product_names(fact: DataFrame, dim_product_df: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` product names by revenue; products sharing a name exactly merge."""
    named = fact.select("product_id", "order_id", "revenue").join(
        dim_product_df.select("product_id", "product_name"), "product_id", "inner"
    )
    return (
        named.groupBy("product_name")
        .agg(_money_sum().alias("revenue"), F.countDistinct("order_id").alias("orders_cnt"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("product_name").asc_nulls_last())
        .limit(n)
    )


def kpi_weekly_active_customers(fact: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Distinct customers per Monday-starting week that has dated fact rows."""
    return (
        dated_fact(fact, dim_date_df, "customer_id")
        .groupBy(week_start("date").alias("week_start"))
        .agg(F.countDistinct("customer_id").alias("weekly_active_customers"))
        .orderBy("week_start")
    )


def monthly_totals(fact: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Revenue and distinct orders per calendar month with dated rows."""
    return (
        dated_fact(fact, dim_date_df, "order_id", "revenue")
        .groupBy(month_start("date").alias("month_start"))
        .agg(_money_sum().alias("revenue"), F.countDistinct("order_id").alias("orders"))
    )


def kpi_monthly_revenue_growth(fact: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Monthly revenue and orders with change against the previous month present.

    The window has no partition, but it runs on the monthly totals (one row
    per month), never on fact rows.
    """
    months = monthly_totals(fact, dim_date_df)
    previous = F.lag("revenue").over(Window.orderBy("month_start"))
    change = (F.col("revenue") - previous).cast("decimal(29,4)")
    return (
        months.select(
            "month_start",
            "revenue",
            "orders",
            change.alias("revenue_change"),
            ratio(change, previous).alias("revenue_mom_growth"),
        )
        .orderBy("month_start")
    )


def _cohort_activity(fact: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Per (cohort month, activity month): active customers and cohort size.

    Each customer's months of one span of the calendar are bits of one number, so a plain
    hash aggregate with fixed-size buffers reduces the fact.  The cohort is the
    earliest month; only the spans of a customer, normally one, are looked at for it.
    """
    dated = dated_fact(fact, dim_date_df, "customer_id").where(F.col("customer_id").isNotNull())
    number = F.year("date") * 12 + F.month("date") - 1
    spans = (
        dated.select("customer_id", number.alias("number"))
        .groupBy("customer_id", F.floor(F.col("number") / MONTHS_PER_SPAN).alias("span"))
        .agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("number") % MONTHS_PER_SPAN).cast("int"))).alias("bits"),
            F.min("number").alias("first"),
        )
    )
    active = F.filter(F.sequence(F.lit(0), F.lit(MONTHS_PER_SPAN - 1)), lambda bit: F.call_function("getbit", "bits", bit) == 1)
    months = spans.select(
        F.min("first").over(Window.partitionBy("customer_id")).alias("cohort"),
        F.explode(F.transform(active, lambda bit: F.col("span") * MONTHS_PER_SPAN + bit)).alias("active"),
    )

    def month(number: str) -> F.Column:
        return F.make_date(F.floor(F.col(number) / 12).cast("int"), (F.col(number) % 12 + 1).cast("int"), F.lit(1))

    activity = months.select(month("cohort").alias("cohort_month"), month("active").alias("activity_month"))
    counted = activity.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # Every member is active in its cohort month, so the cohort size is the
    # largest activity count of the cohort; the window runs on aggregates.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return counted.select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("elapsed"),
        "active_customers",
        size.alias("cohort_size"),
    )


def kpi_cohort_retention(fact: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Monthly cohort retention with the offset wrapping after twelve months.

    Month 13 shows as 1, so a cohort can show the same offset twice; rows are
    ordered by cohort, offset and then activity month.
    """
    cohorts = _cohort_activity(fact, dim_date_df)
    return (
        cohorts.select(
            "cohort_month",
            (F.col("elapsed") % F.lit(12)).cast("int").alias("months_since_cohort"),
            "active_customers",
            "cohort_size",
            ratio("active_customers", "cohort_size").alias("retention_rate"),
            "activity_month",
        )
        .orderBy("cohort_month", "months_since_cohort", "activity_month")
        .drop("activity_month")
    )


def kpi_cohort_retention_elapsed(fact: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Monthly cohort retention by true elapsed months (no wrap)."""
    cohorts = _cohort_activity(fact, dim_date_df)
    return cohorts.select(
        "cohort_month",
        F.col("elapsed").alias("months_since_cohort"),
        "active_customers",
        "cohort_size",
        ratio("active_customers", "cohort_size").alias("retention_rate"),
    ).orderBy("cohort_month", "months_since_cohort")


def kpi_orders_per_active_customer(fact: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Weekly distinct orders, distinct customers and their ratio."""
    return (
        dated_fact(fact, dim_date_df, "customer_id", "order_id")
        .groupBy(week_start("date").alias("week_start"))
        .agg(
            F.countDistinct("customer_id").alias("active_customers"),
            F.countDistinct("order_id").alias("orders"),
        )
        .select(
            "week_start",
            "active_customers",
            "orders",
            ratio("orders", "active_customers").alias("orders_per_active_customer"),
        )
        .orderBy("week_start")
    )


def kpi_weekly_scorecard(fact: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """One weekly row: revenue, orders, active customers, order value, basket size.

    Orders are reduced first (revenue, items and customer per order and week),
    so the weekly aggregate works on orders, not lines, and the fact is read
    once.  All lines of an order carry the order's one customer.
    """
    dated = dated_fact(fact, dim_date_df, "order_id", "product_id", "customer_id", "revenue")
    per_order = dated.groupBy(week_start("date").alias("week_start"), "order_id").agg(
        F.sum("revenue").alias("revenue"),
        F.countDistinct("product_id").alias("items"),
        F.max("customer_id").alias("customer_id"),
    )
    return (
        per_order.groupBy("week_start")
        .agg(
            _money_sum().alias("revenue"),
            F.count("order_id").alias("orders"),
            F.sum("items").alias("items"),
            F.count(F.lit(1)).alias("baskets"),
            F.countDistinct("customer_id").alias("active_customers"),
        )
        .select(
            "week_start",
            "revenue",
            "orders",
            "active_customers",
            ratio("revenue", "orders").alias("avg_order_value"),
            ratio("items", "baskets").alias("avg_basket_size"),
        )
        .orderBy("week_start")
    )


def kpi_department_monthly_revenue(
    fact: DataFrame, dim_product_df: DataFrame, dim_date_df: DataFrame
) -> DataFrame:
    """Revenue and distinct orders per department (as stored) and month."""
    dated = dated_fact(fact, dim_date_df, "product_id", "order_id", "revenue")
    return (
        dated.join(broadcast_products(dim_product_df.select("product_id", "department")), "product_id", "inner")
        .groupBy("department", month_start("date").alias("month_start"))
        .agg(_money_sum().alias("revenue"), F.countDistinct("order_id").alias("orders"))
        .orderBy("department", "month_start")
    )


def top_products_by_department(fact: DataFrame, dim_product_df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue products inside each department.

    Revenue is aggregated per product first; the ranking window then runs on
    one row per product, partitioned by department.
    """
    per_product = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("revenue").alias("revenue"), F.countDistinct("order_id").alias("orders_cnt"))
    )
    ranked = per_product.join(
        dim_product_df.select("product_id", "product_name", "department"), "product_id", "inner"
    ).withColumn(
        "rank_in_department",
        F.row_number().over(
            Window.partitionBy("department").orderBy(
                F.col("revenue").desc_nulls_first(), F.col("product_id").asc()
            )
        ),
    )
    return (
        ranked.where(F.col("rank_in_department") <= n)
        .select(
            "department",
            F.col("rank_in_department").cast("int"),
            "product_id",
            "product_name",
            F.col("revenue").cast(MONEY_SUM).alias("revenue"),
            "orders_cnt",
        )
        .orderBy("department", "rank_in_department")
    )
