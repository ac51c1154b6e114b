"""The weekly KPI pack and the QA suite over a stored mart."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketmart.operators import kpis, quality
from basketmart.plans.mart import Mart, row_counts
from basketmart.sources.storage import Warehouse

KPI_PACK: dict[str, Callable[[Mart], DataFrame]] = {
    "kpi_total_revenue": lambda m: kpis.kpi_total_revenue(m.fact_orders),
    "kpi_total_orders": lambda m: kpis.kpi_total_orders(m.fact_orders),
    "kpi_avg_order_value": lambda m: kpis.kpi_avg_order_value(m.fact_orders),
    "kpi_avg_basket_size": lambda m: kpis.kpi_avg_basket_size(m.fact_orders),
    "kpi_weekly_active_customers": lambda m: kpis.kpi_weekly_active_customers(m.fact_orders, m.dim_date),
    "kpi_repeat_purchase_rate": lambda m: kpis.kpi_repeat_purchase_rate(m.fact_orders),
    "kpi_revenue_by_department": lambda m: kpis.kpi_revenue_by_department(m.fact_orders, m.dim_product),
    "kpi_top_products": lambda m: kpis.kpi_top_products(m.fact_orders, m.dim_product),
    "kpi_monthly_revenue_growth": lambda m: kpis.kpi_monthly_revenue_growth(m.fact_orders, m.dim_date),
    "kpi_cohort_retention": lambda m: kpis.kpi_cohort_retention(m.fact_orders, m.dim_date),
    "kpi_orders_per_active_customer": lambda m: kpis.kpi_orders_per_active_customer(
        m.fact_orders, m.dim_date
    ),
}


def run_kpi_pack(spark: SparkSession, mart: Mart, warehouse: Warehouse, layer: str = "kpi") -> DataFrame:
    """Compute every KPI of the pack and store each as ``<layer>.<kpi_name>``.

    A rerun replaces each table.  Returns ``kpi_name, row_count``.
    """
    stored = {name: warehouse.save(build(mart), layer, name) for name, build in KPI_PACK.items()}
    return row_counts(spark, stored, "kpi_name")


def qa_evidence(mart: Mart, large_basket_threshold: int = 100) -> dict[str, DataFrame]:
    """Evidence rows of every data-quality check on the mart's fact."""
    f = mart.fact_orders
    return {
        "qa_grain": quality.qa_grain(f),
        "qa_null_rates": quality.qa_null_rates(f),
        "qa_orphan_products": quality.qa_orphan_products(f, mart.dim_product),
        "qa_orphan_customers": quality.qa_orphan_customers(f, mart.dim_customer),
        "qa_orphan_dates": quality.qa_orphan_dates(f, mart.dim_date),
        "qa_revenue_reconciliation": quality.qa_revenue_reconciliation(f),
        "qa_suspicious_prices": quality.qa_suspicious_prices(f),
        "qa_basket_distribution": quality.qa_basket_distribution(f),
        "qa_large_baskets": quality.qa_large_baskets(f, threshold=large_basket_threshold),
        "qa_quantity": quality.qa_quantity(f),
        "qa_missing_dates": quality.qa_missing_dates(f),
        "qa_date_range": quality.qa_date_range(f, mart.dim_date),
    }


def run_qa_suite(
    spark: SparkSession,
    mart: Mart,
    warehouse: Warehouse,
    layer: str = "qa",
    expected_range: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Store every check's evidence and the verdict table; return the verdicts.

    A failing check never raises and never touches the mart.
    """
    stored = {name: warehouse.save(found, layer, name) for name, found in qa_evidence(mart).items()}
    report = quality.qa_report(
        mart.fact_orders, mart.dim_product, mart.dim_customer, mart.dim_date, expected_range, evidence=stored
    )
    return warehouse.save(report, layer, "qa_report").orderBy("check_id")
