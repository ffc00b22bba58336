"""Governed KPI jobs and the KPI engine run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import definitions, kpi, restatement
from storepulse.operators.facts import store_day_summary
from storepulse.plans.common import clean, output_dir, summary, write_clean_fact, write_tables
from storepulse.session import checkpointed
from storepulse.sources import tables


def weekly_revenue_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.weekly_revenue_index(clean(spark, data_dir))


def weekly_revenue_index_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.weekly_revenue_index_sql(clean(spark, data_dir))


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.promo_lift(clean(spark, data_dir))


def promo_lift_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.promo_lift_sql(clean(spark, data_dir))


def customer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.customer_conversion(clean(spark, data_dir))


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.mom_growth(clean(spark, data_dir))


def mom_growth_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.mom_growth_sql(clean(spark, data_dir))


def store_tier_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.store_tier_quantile(clean(spark, data_dir))


def store_tier_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.store_tier_ntile(clean(spark, data_dir))


def store_tier_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.store_tier_by_year(clean(spark, data_dir))


def forecast_accuracy_by_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.forecast_accuracy_by_promo(
        clean(spark, data_dir), tables.demand_forecasts(spark, data_dir)
    )


def promo_lift_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.promo_lift_by_region(clean(spark, data_dir), tables.outlets(spark, data_dir))


def forecast_run_accuracy_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.forecast_run_accuracy_by_week(tables.demand_forecasts(spark, data_dir))


def kpi_engine_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clean_fact: DataFrame | None = None,
) -> DataFrame:
    """Compute the five governed KPI tables from the clean fact, write them (overwriting) and
    return the run summary, computed from the written tables so the summary reads them back
    instead of recomputing the KPIs.

    ``clean_fact`` is the one that a quality gate wrote; without it, the job writes its own first.
    It is summarised to store-day groups in one scan; the summary is checkpointed once and every KPI
    reads it.
    """
    target = output_dir(spark, data_dir, "kpi", out_dir)
    if clean_fact is None:
        clean_fact = write_clean_fact(spark, data_dir, os.path.join(target, "clean_fact"))
    fact = checkpointed(store_day_summary(clean_fact))
    built = {
        "weekly_revenue_index": kpi.weekly_revenue_index(fact),
        "promo_lift": kpi.promo_lift(fact),
        "customer_conversion": kpi.customer_conversion(fact),
        "mom_growth": kpi.mom_growth(fact),
        "store_tier_quantile": kpi.store_tier_quantile(fact),
    }
    saved = {name: spark.read.parquet(path) for name, path in write_tables(built, target).items()}
    return kpi.kpi_run_summary(
        fact,
        saved["weekly_revenue_index"],
        saved["promo_lift"],
        saved["customer_conversion"],
        saved["mom_growth"],
        saved["store_tier_quantile"],
    )


def kpi_definition_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each governed KPI with its other definitions. The keys whose values differ are written,
    with both values, to a review table."""
    target = output_dir(spark, data_dir, "definitions", out_dir)
    values = definitions.definition_values(summary(spark, data_dir, shared=True))
    compared_path = os.path.join(target, "compared")
    definitions.compare_definitions(values).write.mode("overwrite").parquet(compared_path)
    compared = spark.read.parquet(compared_path)
    review = compared.filter("differs").drop("differs")
    review.write.mode("overwrite").parquet(os.path.join(target, "review"))
    return definitions.definition_summary(compared)


def kpi_restatement(
    spark: SparkSession, data_dir: str, close_day: int = restatement.CLOSE_DAY
) -> DataFrame:
    """Monthly KPIs as known when their month closed, against today's. Months count once a record has
    arrived after their close."""
    feed = tables.store_days(spark, data_dir)
    latest = feed.agg(restatement.first_close(F.max("loaded_at"), close_day)).first()[0]
    versions = checkpointed(restatement.record_versions(feed, close_day))
    return restatement.kpi_restatement(versions, None if latest is None else latest - 1)
