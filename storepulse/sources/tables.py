"""Readers for the input tables of a data folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; Parquet prunes columns and pushes filters."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_days")


def outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outlets")


def demand_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_forecasts")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export of one of the tables (header line, columns named as in the schema)
    as text and conform it to the declared types; unparsable values become NULL."""
    raw = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    return conform(raw, SCHEMAS[name])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the columns of ``schema`` to their declared types with ``try_cast`` (bad values
    become NULL, never an error), turn NaN into NULL in double columns, add missing columns
    as NULL, and pass other columns through after them."""
    present = set(df.columns)
    typed = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name).try_cast(field.dataType)
            if isinstance(field.dataType, T.DoubleType):
                col = F.nanvl(col, F.lit(None).cast("double"))
        else:
            col = F.lit(None).cast(field.dataType)
        typed.append(col.alias(field.name))
    extra = [c for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*typed, *extra)
