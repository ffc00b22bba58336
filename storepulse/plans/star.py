"""Star schema build and the sliced measures and reports over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import kpi, measures, reports, slicers, star
from storepulse.operators.facts import store_day_summary, with_periods
from storepulse.plans.common import (
    clean,
    fact,
    latest,
    output_dir,
    stores_dim,
    summary,
    table_catalogue,
    write_tables,
)
from storepulse.plans.quality import with_period_columns
from storepulse.session import checkpointed
from storepulse.sources import tables


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores_dim(spark, data_dir)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_date(clean(spark, data_dir))


def dim_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_promo(clean(spark, data_dir))


def star_schema_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clean_fact: DataFrame | None = None,
) -> DataFrame:
    """Write fact_sales, dim_store, dim_date and dim_promo (overwriting) and return the row
    count of each written table. Sales come from ``clean_fact``, or else from the feed."""
    target = output_dir(spark, data_dir, "star", out_dir)
    # the three dimensions read one checkpointed summary; the fact is at feed-row grain
    rows = clean(spark, data_dir) if clean_fact is None else clean_fact
    c = checkpointed(store_day_summary(rows))
    built = {
        "fact_sales": with_period_columns(rows),
        "dim_store": stores_dim(spark, data_dir, base=c),
        "dim_date": star.dim_date(c),
        "dim_promo": star.dim_promo(c),
    }
    return table_catalogue(spark, write_tables(built, target))


def star_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.star_slice(fact(spark, data_dir))


def slice_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.slice_label(fact(spark, data_dir))


def slice_base_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.slice_base_measures(fact(spark, data_dir), ["year", "store_type"])


def calendar_revenue_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.calendar_revenue_index(summary(spark, data_dir, shared=True))


def trailing_28d_revenue_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.trailing_28d_revenue_ratio(summary(spark, data_dir, shared=True))


def promo_lift_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.promo_lift_totals(fact(spark, data_dir), ["year", "store_type"])


def promo_lift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.promo_lift_daily(fact(spark, data_dir), ["store_type", "month"])


def negative_lift_store_share(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = clean(spark, data_dir).filter(F.col("date").isNotNull())
    return measures.negative_lift_store_share(with_periods(dated))


def mom_growth_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.mom_growth_calendar(clean(spark, data_dir))


def sales_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.sales_ytd(clean(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.yoy_growth(clean(spark, data_dir))


def yoy_growth_ytd(spark: SparkSession, data_dir: str, base: str = "ytd") -> DataFrame:
    return measures.yoy_growth_ytd(clean(spark, data_dir), base=base)


def forecast_error_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = measures.typed_forecasts(latest(spark, data_dir), tables.outlets(spark, data_dir))
    return measures.forecast_error(typed, ["store_type", "month"])


def forecast_accuracy_all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.forecast_accuracy_all_sales(
        summary(spark, data_dir, shared=True), latest(spark, data_dir)
    )


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.forecast_error_metrics(latest(spark, data_dir, require_forecast=False))


def store_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.store_revenue_share(clean(spark, data_dir))


def revenue_vs_tier_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.revenue_vs_tier_avg(kpi.store_tier_quantile(clean(spark, data_dir)))


def stores_by_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.stores_by_trend(summary(spark, data_dir, shared=True))


def kpi_status_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_status_colors(
        summary(spark, data_dir, shared=True), latest(spark, data_dir, require_forecast=False)
    )


def kpi_status_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_status_bands(
        summary(spark, data_dir, shared=True), latest(spark, data_dir, require_forecast=False)
    )


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = measures.typed_forecasts(latest(spark, data_dir), tables.outlets(spark, data_dir))
    base = summary(spark, data_dir, shared=True)
    return reports.kpi_scorecard(fact(spark, data_dir, base=base), typed)


def store_action_list(spark: SparkSession, data_dir: str) -> DataFrame:
    c = summary(spark, data_dir, shared=True)
    return reports.store_action_list(
        kpi.store_tier_quantile(c), kpi.weekly_revenue_index(c), kpi.mom_growth(c)
    )


def promo_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.promo_by_store_type(fact(spark, data_dir))


def store_month_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    base = summary(spark, data_dir, shared=True)
    return measures.store_month_detail(base, fact(spark, data_dir, base=base))


def store_history_12m(spark: SparkSession, data_dir: str, store: int = 1) -> DataFrame:
    """Twelve months of one store for drill-through, by default the online shop."""
    own = clean(spark, data_dir).filter(F.col("store") == store)
    return measures.store_history(checkpointed(store_day_summary(own))).select(
        "store", "month", "sales", "revenue_index", "index_color", "promo_lift"
    )


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foundation measures for every setting of the five slicers."""
    sums = checkpointed(slicers.store_week_sums(clean(spark, data_dir)))
    return slicers.slicer_cube(sums, slicers.store_slicers(sums, tables.outlets(spark, data_dir)))


def sliced_store_months(
    spark: SparkSession, data_dir: str, where: dict | None = None
) -> DataFrame:
    """The dashboard's store table under some slicers, by default promotion sales of type "a" in 2023."""
    where = {"year": 2023, "store_type": "a", "promo": 1} if where is None else where
    rows = clean(spark, data_dir)
    dimension = stores_dim(spark, data_dir, base=rows).select("store", "store_type", "tier")
    sums = checkpointed(slicers.store_month_sums(rows, where))
    return slicers.sliced_store_months(sums, dimension, where)
