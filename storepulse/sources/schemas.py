"""Declared schemas of the input tables. Reading with a schema skips inference and pins types."""

from pyspark.sql import types as T

STORE_DAYS = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("customers", T.LongType()),
        T.StructField("open", T.IntegerType()),
        T.StructField("promo", T.IntegerType()),
        T.StructField("state_holiday", T.StringType()),
        T.StructField("school_holiday", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("remark", T.StringType()),
    ]
)

OUTLETS = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("store_type", T.StringType()),
        T.StructField("assortment", T.StringType()),
        T.StructField("competition_distance", T.DoubleType()),
        T.StructField("competition_open_since", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("remark", T.StringType()),
    ]
)

DEMAND_FORECASTS = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("promo", T.IntegerType()),
        T.StructField("forecast_sales", T.DoubleType()),
        T.StructField("actual_sales", T.DoubleType()),
        T.StructField("model", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

LANDING_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

# Typed store-day rows parsed from the legacy CSV drop.
INGESTED_SALES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("store", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("customers", T.LongType()),
        T.StructField("open", T.IntegerType()),
        T.StructField("promo", T.IntegerType()),
        T.StructField("state_holiday", T.StringType()),
        T.StructField("school_holiday", T.IntegerType()),
    ]
)

SCHEMAS = {
    "store_days": STORE_DAYS,
    "outlets": OUTLETS,
    "demand_forecasts": DEMAND_FORECASTS,
    "landing_lines": LANDING_LINES,
}
