"""Exploration jobs: the statistics behind the exploration charts, and the exploration run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import explore, kpi
from storepulse.operators.facts import store_day_summary
from storepulse.plans.common import clean, output_dir, summary, table_catalogue, write_tables
from storepulse.session import checkpointed
from storepulse.sources import tables


def _trimmed(spark: SparkSession, data_dir: str, shared: bool = False) -> DataFrame:
    """Trimmed store-month lifts; ``shared`` checkpoints them for jobs that read them twice."""
    trimmed = explore.promo_lift_trimmed(
        kpi.promo_lift(clean(spark, data_dir)), tables.outlets(spark, data_dir)
    )
    return checkpointed(trimmed) if shared else trimmed


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.dataset_overview(clean(spark, data_dir))


def revenue_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.revenue_by_store_type(clean(spark, data_dir), tables.outlets(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.monthly_revenue_trend(clean(spark, data_dir))


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.seasonality_profile(clean(spark, data_dir))


def seasonal_peak_trough(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.seasonal_peak_trough(
        explore.seasonality_profile(clean(spark, data_dir))
    )


def promo_lift_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trimmed(spark, data_dir)


def promo_lift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.promo_lift_summary(_trimmed(spark, data_dir, shared=True))


def promo_lift_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.promo_lift_histogram(_trimmed(spark, data_dir, shared=True))


def promo_lift_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.promo_lift_box_stats(_trimmed(spark, data_dir, shared=True))


def promo_lift_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.promo_lift_quantiles_approx(_trimmed(spark, data_dir))


def tier_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    c = summary(spark, data_dir, shared=True)
    return explore.tier_benchmark(
        kpi.store_tier_quantile(c), kpi.customer_conversion(c), kpi.weekly_revenue_index(c)
    )


def mom_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.mom_volatility(kpi.mom_growth(clean(spark, data_dir)))


def top_stores_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_stores_by_index(kpi.weekly_revenue_index(clean(spark, data_dir)))


def index_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    wri = checkpointed(kpi.weekly_revenue_index(clean(spark, data_dir)))
    return explore.index_heatmap(wri, explore.top_stores_by_index(wri))


def index_heatmap_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    wri = checkpointed(kpi.weekly_revenue_index(clean(spark, data_dir)))
    return explore.index_heatmap_wide(
        explore.index_heatmap(wri, explore.top_stores_by_index(wri))
    )


def eda_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clean_fact: DataFrame | None = None,
) -> DataFrame:
    """Exploration run: writes every exploration table and returns a catalogue of them
    (table name and row count). Sales come from ``clean_fact``, or else from the feed. The store-day summary of the clean fact and the KPI tables
    the charts build on are written first and read back, so each chart reads materialised
    inputs and the feed is scanned once."""
    target = output_dir(spark, data_dir, "eda", out_dir)
    base = os.path.join(target, "inputs")
    master = tables.outlets(spark, data_dir)
    summary_path = os.path.join(base, "store_day_summary")
    rows = clean(spark, data_dir) if clean_fact is None else clean_fact
    store_day_summary(rows).write.mode("overwrite").parquet(summary_path)
    c = spark.read.parquet(summary_path)
    inputs = {
        "weekly_revenue_index": kpi.weekly_revenue_index(c),
        "promo_lift": kpi.promo_lift(c),
        "customer_conversion": kpi.customer_conversion(c),
        "mom_growth": kpi.mom_growth(c),
        "store_tier_quantile": kpi.store_tier_quantile(c),
    }
    t = {name: spark.read.parquet(path) for name, path in write_tables(inputs, base).items()}
    t["clean_fact"] = c
    trimmed = explore.promo_lift_trimmed(t["promo_lift"], master)
    profile = explore.seasonality_profile(t["clean_fact"])
    top = explore.top_stores_by_index(t["weekly_revenue_index"])
    charts = {
        "dataset_overview": explore.dataset_overview(t["clean_fact"]),
        "revenue_by_store_type": explore.revenue_by_store_type(t["clean_fact"], master),
        "monthly_revenue_trend": explore.monthly_revenue_trend(t["clean_fact"]),
        "seasonality_profile": profile,
        "seasonal_peak_trough": explore.seasonal_peak_trough(profile),
        "promo_lift_trimmed": trimmed,
        "promo_lift_summary": explore.promo_lift_summary(trimmed),
        "promo_lift_histogram": explore.promo_lift_histogram(trimmed),
        "promo_lift_box_stats": explore.promo_lift_box_stats(trimmed),
        "tier_benchmark": explore.tier_benchmark(
            t["store_tier_quantile"], t["customer_conversion"], t["weekly_revenue_index"]
        ),
        "mom_volatility": explore.mom_volatility(t["mom_growth"]),
        "top_stores_by_index": top,
        "index_heatmap": explore.index_heatmap(t["weekly_revenue_index"], top),
    }
    return table_catalogue(spark, write_tables(charts, target))
