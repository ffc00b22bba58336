"""Shared inputs of the jobs: the clean fact, the store-day series and the latest forecasts."""

from __future__ import annotations

import hashlib
import logging
import os
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import facts
from storepulse.operators.kpi import store_tier_quantile
from storepulse.operators.star import dim_store, sales_fact
from storepulse.session import checkpointed, work_dir
from storepulse.sources import tables

log = logging.getLogger("storepulse")


def dataset_tag(data_dir: str) -> str:
    """A readable, collision-free folder name for the outputs of one input folder."""
    norm = os.path.abspath(data_dir).rstrip("/")
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm)) or "data"
    return f"{base}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"


def output_dir(spark: SparkSession, data_dir: str, job: str, out_dir: str | None = None) -> str:
    if out_dir:
        return out_dir
    return work_dir(spark, dataset_tag(data_dir), job)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of the sales feed."""
    return facts.clean_rows(tables.store_days(spark, data_dir))


def write_clean_fact(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the clean fact, the clean rows with the columns of the store master, and read it."""
    with_master(spark, data_dir).filter(facts.clean_rule()).write.mode("overwrite").parquet(path)
    return read_clean_fact(spark, path)


def read_clean_fact(spark: SparkSession, path: str) -> DataFrame:
    """The feed's own columns of a written clean fact."""
    return spark.read.parquet(path).select(facts.STORE_DAYS_COLUMNS)


def with_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with the columns of the store master (NULL for stores not in it)."""
    master = tables.outlets(spark, data_dir).withColumnRenamed("remark", "outlet_remark")
    return tables.store_days(spark, data_dir).join(master, "store", "left")


def summary(spark: SparkSession, data_dir: str, shared: bool = False) -> DataFrame:
    """Clean rows aggregated to store-day groups: the shared input of the KPIs and measures.

    With ``shared`` the summary is checkpointed (written once to the checkpoint folder) for
    jobs that read it in several branches. Otherwise the optimizer pushes each branch's
    filters and column pruning below the aggregate, the branches no longer match, and each
    would scan the feed again. The checkpoint also cuts the lineage, so a lost executor only
    costs re-reading the small summary.
    """
    df = facts.store_day_summary(clean(spark, data_dir))
    return checkpointed(df) if shared else df


def series(spark: SparkSession, data_dir: str, shared: bool = False) -> DataFrame:
    """Open store-day series (one row per store and open day)."""
    rows = summary(spark, data_dir, shared=True) if shared else clean(spark, data_dir)
    return facts.store_day_series(rows)


def latest(spark: SparkSession, data_dir: str, require_forecast: bool = True) -> DataFrame:
    return facts.latest_forecasts(tables.demand_forecasts(spark, data_dir), require_forecast)


def stores_dim(spark: SparkSession, data_dir: str, base: DataFrame | None = None) -> DataFrame:
    base = clean(spark, data_dir) if base is None else base
    return dim_store(tables.outlets(spark, data_dir), store_tier_quantile(base))


def fact(spark: SparkSession, data_dir: str, base: DataFrame | None = None) -> DataFrame:
    """The star schema's sales fact of dated clean rows with periods and the cleaned
    store type. ``base`` passes a summary the caller already holds."""
    base = clean(spark, data_dir) if base is None else base
    return sales_fact(base, tables.outlets(spark, data_dir))


def write_tables(frames: dict[str, DataFrame], folder: str, parallel: int = 4) -> dict[str, str]:
    """Write independent frames as Parquet tables below ``folder`` (overwriting) and return
    their paths by name.

    Each write is an ordinary distributed Spark job; submitting them from a few driver threads
    lets small jobs share the executors instead of queueing one after another. An error in any
    write is raised here.
    """
    paths = {name: os.path.join(folder, name) for name in frames}

    def write(name: str) -> None:
        frames[name].write.mode("overwrite").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(frames)))) as pool:
        list(pool.map(write, frames))
    return paths


def table_catalogue(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, row_count) of written tables, counted from the files."""
    parts = [
        spark.read.parquet(path)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, path in paths.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
