"""Shared fact builders: the clean-row rule, the open store-day series, the latest forecast per
store-day, the latest record per feed key, and cleaned store attributes.

Scale note: the online shop sends many batch rows per day and may hold a large share of all
rows. Every builder that feeds a per-store window first aggregates to one row per store and
day (or week, or month), with map-side partial aggregation, so no task ever holds one store's
raw rows and windows only see at most one row per store-period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.calendar import month_start, week_start

STORE_DAYS_COLUMNS = [
    "store",
    "date",
    "batch",
    "day_of_week",
    "sales",
    "customers",
    "open",
    "promo",
    "state_holiday",
    "school_holiday",
    "loaded_at",
    "load_id",
    "source_file",
    "remark",
]


def clean_rule() -> Column:
    """A feed row is fit for KPIs when sales is a non-negative number, customers is known, and
    the store did not report sales on a closed day. A NULL open flag never removes a row."""
    sales = F.col("sales")
    return (
        sales.isNotNull()
        & ~F.isnan(sales)
        & F.col("customers").isNotNull()
        & (sales >= 0)
        & ~F.coalesce((F.col("open") == 0) & (sales > 0), F.lit(False))
    )


def clean_rows(store_days: DataFrame) -> DataFrame:
    """Rows of the feed that pass the clean rule, repeats and NULL flags kept, columns unchanged."""
    return store_days.filter(clean_rule())


def clean_row_counts(store_days: DataFrame) -> DataFrame:
    """One row: kept_rows (rows passing the clean rule) and total_rows, in one scan."""
    return store_days.agg(
        F.count_if(clean_rule()).alias("kept_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def store_day_summary(clean: DataFrame) -> DataFrame:
    """Clean rows aggregated to (store, date, promo, open, has_customers): summed sales and
    customers and the number of feed rows.

    Every KPI and measure only sums sales and customers, counts rows or distinct days, and
    groups by store and calendar periods, so each of them can be computed from this summary
    exactly as from the clean rows. Building it is one scan with map-side partial aggregation;
    the online shop's many batch rows per day collapse to one or two rows before the shuffle.
    When several measures of one query read the same summary, Spark computes its exchange once
    and reuses it.
    """
    return clean.groupBy(
        "store", "date", "promo", "open", (F.col("customers") > 0).alias("has_customers")
    ).agg(
        F.sum("sales").alias("sales"),
        F.sum("customers").alias("customers"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def row_count(df: DataFrame, condition: Column | None = None) -> Column:
    """Aggregate counting feed rows: sums ``n_rows`` on a summary, counts rows otherwise."""
    if "n_rows" in df.columns:
        value = F.col("n_rows")
        return F.coalesce(F.sum(value if condition is None else F.when(condition, value)), F.lit(0))
    return F.count_if(condition) if condition is not None else F.count(F.lit(1))


def with_customers(df: DataFrame) -> DataFrame:
    """Rows (or summary groups) with customers > 0."""
    if "has_customers" in df.columns:
        return df.filter(F.col("has_customers"))
    return df.filter(F.col("customers") > 0)


def with_periods(df: DataFrame) -> DataFrame:
    """Adds week (its Monday), month (its first day) and year; a NULL date gives NULLs."""
    return df.withColumns(
        {
            "week": week_start(F.col("date")),
            "month": month_start(F.col("date")),
            "year": F.year(F.col("date")),
        }
    )


def open_dated(clean: DataFrame) -> DataFrame:
    """Clean rows of open days with a known date: the input of every sales KPI."""
    return clean.filter((F.col("open") == 1) & F.col("date").isNotNull())


def store_day_series(clean: DataFrame) -> DataFrame:
    """One row per open store-day: sales summed over the day's rows (batches and repeats),
    promo the largest non-NULL flag of those rows. Offsets over this series count open days."""
    return (
        open_dated(clean)
        .groupBy("store", "date")
        .agg(F.sum("sales").alias("sales"), F.max("promo").alias("promo"))
    )


def daily_open_sales(clean: DataFrame) -> DataFrame:
    """Open sales per (store, date) with a known date; the input of calendar-window measures."""
    return open_dated(clean).groupBy("store", "date").agg(F.sum("sales").alias("sales"))


def latest_forecasts(forecasts: DataFrame, require_forecast: bool = True) -> DataFrame:
    """The forecast fact reduced to the latest run per (store, date): greatest created_at, ties
    by greater run_id. With ``require_forecast`` rows without a forecast value are dropped first.

    ``max_by`` over a struct runs as a sort-based aggregate with a map-side partial step: re-runs
    of one store-day collapse before the shuffle, and the sort spills to disk rather than
    holding every group in memory.
    """
    if require_forecast:
        forecasts = forecasts.filter(F.col("forecast_sales").isNotNull())
    value_cols = [c for c in forecasts.columns if c not in ("store", "date")]
    picked = forecasts.groupBy("store", "date").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in value_cols]),
            F.struct(F.col("created_at"), F.col("run_id")),
        ).alias("_latest")
    )
    return picked.select("store", "date", *[F.col("_latest")[c].alias(c) for c in value_cols])


def latest_records(store_days: DataFrame) -> DataFrame:
    """Current-state view of the feed: per (store, date, batch) with a known date, the record
    with the greatest loaded_at, ties by greatest load_id. Exact repeats collapse. The result
    does not depend on row order, so re-applying a load or merging loads in any order agrees.

    Picking whole records sorts them. The feed holds few repeats, so its rows are dealt by key first:
    tasks then sort their share of the keys once, and not whole input splits before the shuffle too."""
    cols = [c for c in STORE_DAYS_COLUMNS if c != "remark" and c in store_days.columns]
    value_cols = [c for c in cols if c not in ("store", "date", "batch")]
    picked = (
        store_days.filter(F.col("date").isNotNull())
        .select(*cols)
        .repartition("store", "date", "batch")
        .groupBy("store", "date", "batch")
        .agg(
            F.max_by(
                F.struct(*[F.col(c) for c in value_cols]),
                F.struct(F.col("loaded_at"), F.col("load_id")),
            ).alias("_latest")
        )
    )
    return picked.select(
        "store", "date", "batch", *[F.col("_latest")[c].alias(c) for c in value_cols]
    ).select(*cols)


def store_types(outlets: DataFrame, case: str = "lower") -> DataFrame:
    """(store, store_type) with the type trimmed of blanks and lower- or upper-cased."""
    fn = F.lower if case == "lower" else F.upper
    return outlets.select("store", fn(F.trim(F.col("store_type"))).alias("store_type"))


# Expected-result SQL (DuckDB dialect, over the input tables as views) of the clean-row rule; the
# other expected-result statements build on it as a common table expression.
CLEAN_ROWS_SQL = """
SELECT * FROM store_days
WHERE sales IS NOT NULL AND NOT isnan(sales) AND customers IS NOT NULL AND sales >= 0
  AND NOT coalesce(open = 0 AND sales > 0, false)
"""

# The latest record per (store, date, batch): greatest loaded_at, then greatest load_id.
LATEST_RECORDS_SQL = """
SELECT store, date, batch, day_of_week, sales, customers, open, promo, state_holiday,
       school_holiday, loaded_at, load_id, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY store, date, batch
                                   ORDER BY loaded_at DESC, load_id DESC) AS rn
      FROM store_days WHERE date IS NOT NULL)
WHERE rn = 1
"""

# The latest forecast per (store, date) among rows with a forecast value.
LATEST_FORECASTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY store, date
                               ORDER BY created_at DESC, run_id DESC) AS rn
  FROM demand_forecasts WHERE forecast_sales IS NOT NULL)
WHERE rn = 1
"""

# The latest forecast run per (store, date), whatever its values.
LATEST_RUN_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY store, date
                               ORDER BY created_at DESC, run_id DESC) AS rn
  FROM demand_forecasts)
WHERE rn = 1
"""

# Open store-day series: dated open clean rows summed per (store, date).
STORE_DAY_SERIES_SQL = f"""
SELECT store, date, sum(sales) AS sales, max(promo) AS promo
FROM ({CLEAN_ROWS_SQL}) WHERE open = 1 AND date IS NOT NULL
GROUP BY store, date
"""
