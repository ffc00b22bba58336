"""Ingestion jobs: legacy CSV lines into typed rows, and the batch and streaming upserts of
the sales feed into the current store-day table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import backfill, facts
from storepulse.plans.common import output_dir, write_tables
from storepulse.session import checkpointed
from storepulse.sources import csv_lines, tables
from storepulse.sources.sales_table import SalesTable
from storepulse.streaming.feed import start_feed_stream
from storepulse.streaming.feature_refresh import FeatureRefresh
from storepulse.streaming.kpi_refresh import KpiRefresh
from storepulse.streaming.sales_upsert import start_sales_upsert
from storepulse.streaming.week_gate import WeekGate


def sales_csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the legacy lines; write good rows as a typed table and failed lines, with a
    reason, to a quarantine table. Returns the typed rows as written."""
    target = output_dir(spark, data_dir, "csv_ingest", out_dir)
    parsed_path = os.path.join(target, "_parsed")
    csv_lines.parse_lines(tables.landing_lines(spark, data_dir)).write.mode("overwrite").parquet(
        parsed_path
    )
    parsed = spark.read.parquet(parsed_path)
    paths = write_tables(
        {"sales": csv_lines.good_rows(parsed), "quarantine": csv_lines.quarantined(parsed)},
        target,
    )
    return spark.read.parquet(paths["sales"])


def legacy_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete the sales history: store-days that the feed lacks come from the legacy drop. Writes the
    history, contradictory legacy rows and store-days whose sources differ; returns the history.

    The feed's rows replace the whole old history before legacy rows join them. So a run that stops
    halfway leaves days missing, never days of two sources, and the next run adds them.
    """
    target = output_dir(spark, data_dir, "backfill", out_dir)
    path = os.path.join(target, "history")

    def write(rows: DataFrame, source: str, mode: str) -> None:
        (
            rows.select("store", "date", "batch", *backfill.VALUES, F.lit(source).alias("source"))
            .write.mode(mode)
            .option("partitionOverwriteMode", "static")
            .partitionBy("source")
            .parquet(path)
        )

    def history() -> DataFrame:
        return spark.read.schema(backfill.HISTORY_SCHEMA).parquet(path)

    latest = facts.latest_records(tables.store_days(spark, data_dir))
    write(latest.filter(facts.clean_rule()), "feed", "overwrite")
    legacy = csv_lines.good_rows(csv_lines.parse_lines(tables.landing_lines(spark, data_dir)))
    days = checkpointed(backfill.legacy_days(legacy, history()))
    write(backfill.missing_days(days), "legacy", "append")
    write_tables(
        {"review": backfill.contradictory_days(days), "differences": backfill.differing_days(days)},
        target,
    )
    return history()


def sales_merge_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, load: int = 0
) -> DataFrame:
    """Merge the whole feed, as one load, into the current table and return the table. Merging it again
    replaces the load, also where the feed has lost rows since."""
    table = SalesTable(spark, os.path.join(output_dir(spark, data_dir, "sales_current", out_dir), "by_load"))
    table.merge(tables.store_days(spark, data_dir), load)
    return table.current()


def feed_files(data_dir: str) -> str:
    """The feed as a source of a file stream, which lists a folder or a glob, not a single file; a
    one-name brace glob matches exactly the feed file."""
    return os.path.join(data_dir, "{store_days.parquet}")


def sales_stream_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the feed into the current table (everything available, then stop) and return
    the table. Re-running resumes from the stream checkpoint."""
    target = os.path.join(output_dir(spark, data_dir, "sales_stream", out_dir), "by_load")
    table = SalesTable(spark, target)
    start_sales_upsert(
        spark,
        feed_files(data_dir),
        table,
        os.path.join(target, "_stream_checkpoint"),
        max_files_per_trigger=files_per_batch,
    ).awaitTermination()
    return table.current()


def _follow_feed(
    spark: SparkSession, data_dir: str, target: str, name: str, apply_batch, files_per_batch: int
) -> None:
    """Stream the feed into the tables below ``target``: everything available, then stop."""
    start_feed_stream(
        spark,
        feed_files(data_dir),
        apply_batch,
        name,
        os.path.join(target, "_stream_checkpoint"),
        files_per_batch,
    ).awaitTermination()


def kpi_stream_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the feed into the store KPIs and return their current values. Running it again goes on
    where the stream stopped."""
    target = output_dir(spark, data_dir, "kpi_stream", out_dir)
    refresh = KpiRefresh(spark, target)
    _follow_feed(spark, data_dir, target, "kpi_refresh", refresh.apply, files_per_batch)
    return refresh.values.latest()


def feature_stream_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the feed into the forecast features of every store-day and return their current state."""
    target = output_dir(spark, data_dir, "feature_stream", out_dir)
    refresh = FeatureRefresh(spark, target)
    _follow_feed(spark, data_dir, target, "feature_refresh", refresh.apply, files_per_batch)
    return refresh.features.latest().drop("month")


def dq_stream_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the feed into the readiness scores of store-weeks and return the current ones. The rows of
    store-weeks under review are in the table ``review``."""
    target = output_dir(spark, data_dir, "week_gate", out_dir)
    gate = WeekGate(spark, target)
    _follow_feed(spark, data_dir, target, "week_gate", gate.apply, files_per_batch)
    return gate.scores()
