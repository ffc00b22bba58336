"""Report tables: per-store status colours and bands, the year by store-type scorecard, the
store action list and the promotion report per store type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.metrics import bias_pct, mape_pct, wape_pct
from storepulse.functions.numeric import round_half_even, safe_div
from storepulse.functions.status import band, colour
from storepulse.operators.facts import CLEAN_ROWS_SQL, LATEST_RUN_SQL
from storepulse.operators.kpi import MOM_GROWTH_SQL, STORE_TIER_QUANTILE_SQL, WEEKLY_REVENUE_INDEX_SQL
from storepulse.operators.measures import (
    MOM_GROWTH_CALENDAR_SQL,
    STORE_TREND_INDEX_SQL,
    daily_lift,
    daily_lift_sql,
    forecast_error_sql,
    forecast_error,
    mom_growth_calendar,
    promo_lift_daily,
    store_trend_index,
)
from storepulse.operators.ranking import with_rank
from storepulse.operators.star import SALES_FACT_SQL, join_null_safe


def forecast_error_metrics(latest: DataFrame, by: list[str] | None = None) -> DataFrame:
    """WAPE, bias and MAPE (over actual > 0) of stored forecasts against their recorded actuals
    per slice (default: per model), rounded half to even at 2 decimals."""
    by = by or ["model"]
    rows = latest.filter(F.col("forecast_sales").isNotNull() & F.col("actual_sales").isNotNull())
    a, f = F.col("actual_sales"), F.col("forecast_sales")
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        round_half_even(wape_pct(a, f), 2).alias("wape_pct"),
        round_half_even(bias_pct(a, f), 2).alias("bias_pct"),
        round_half_even(mape_pct(a, f), 2).alias("mape_pct"),
    )


def _store_forecast_pcts(latest: DataFrame) -> DataFrame:
    rows = latest.filter(F.col("forecast_sales").isNotNull() & F.col("actual_sales").isNotNull())
    a, f = F.col("actual_sales"), F.col("forecast_sales")
    return rows.groupBy("store").agg(
        wape_pct(a, f).alias("wape_pct"), bias_pct(a, f).alias("bias_pct")
    )


def _stores_with_clean_rows(clean: DataFrame) -> DataFrame:
    return clean.select("store").distinct()


def kpi_status_colors(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Per store: calendar revenue index, latest calendar month-over-month growth and forecast
    WAPE, each with its traffic-light colour (first rule set)."""
    idx = store_trend_index(clean)
    growth = mom_growth_calendar(clean)
    latest_growth = growth.groupBy("store").agg(
        F.max_by(F.col("mom_growth_pct"), F.col("month")).alias("mom_growth_pct")
    )
    fc = _store_forecast_pcts(latest).select("store", "wape_pct")
    out = (
        _stores_with_clean_rows(clean)
        .join(idx, "store", "left")
        .join(latest_growth, "store", "left")
        .join(fc, "store", "left")
    )
    return out.select(
        "store",
        "revenue_index",
        colour(F.col("revenue_index"), "revenue_index").alias("index_color"),
        "mom_growth_pct",
        colour(F.col("mom_growth_pct"), "mom_growth_pct").alias("mom_color"),
        "wape_pct",
        colour(F.col("wape_pct"), "wape_pct").alias("wape_color"),
    )


def kpi_status_bands(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Per store: forecast WAPE, bias and the calendar revenue index with GREEN / AMBER / RED
    bands (second rule set)."""
    idx = store_trend_index(clean)
    fc = _store_forecast_pcts(latest)
    out = _stores_with_clean_rows(clean).join(fc, "store", "left").join(idx, "store", "left")
    return out.select(
        "store",
        "wape_pct",
        band(F.col("wape_pct"), "wape_pct").alias("wape_band"),
        "bias_pct",
        band(F.abs(F.col("bias_pct")), "abs_bias_pct").alias("bias_band"),
        "revenue_index",
        band(F.col("revenue_index"), "revenue_index").alias("index_band"),
    )


def kpi_scorecard(fact: DataFrame, typed_latest: DataFrame) -> DataFrame:
    """One row per (year, store type): sales, the same type's sales the year before, YoY
    growth, daily-total promotion lift and forecast WAPE, each with its band."""
    by = ["year", "store_type"]
    sales = (
        fact.filter(F.col("open") == 1)
        .groupBy(*by)
        .agg(F.sum("sales").alias("sales"))
    )
    slices = join_null_safe(fact.select(*by).distinct(), sales, by, "left").withColumn(
        "sales", F.coalesce(F.col("sales"), F.lit(0.0))
    )
    prior = sales.select(
        (F.col("year") + 1).alias("year"), "store_type", F.col("sales").alias("prior_year_sales")
    )
    lift = promo_lift_daily(fact, by).select(*by, (F.col("promo_lift") * 100.0).alias("promo_lift_pct"))
    wape = forecast_error(typed_latest, by).select(*by, (F.col("wape") * 100.0).alias("wape_pct"))
    out = join_null_safe(slices, prior, by, "left")
    out = join_null_safe(out, lift, by, "left")
    out = join_null_safe(out, wape, by, "left")
    yoy = safe_div(F.col("sales") - F.col("prior_year_sales"), F.col("prior_year_sales")) * 100.0
    return out.select(
        "year",
        "store_type",
        "sales",
        "prior_year_sales",
        yoy.alias("yoy_pct"),
        band(yoy, "yoy_pct").alias("yoy_band"),
        "promo_lift_pct",
        band(F.col("promo_lift_pct"), "promo_lift_pct").alias("lift_band"),
        "wape_pct",
        band(F.col("wape_pct"), "wape_pct").alias("wape_band"),
    )


def store_action_list(tiers: DataFrame, wri: DataFrame, growth: DataFrame) -> DataFrame:
    """Per tiered store: tier, sales, the latest weekly revenue index and the latest growth,
    ranked worst index first (NULLs last, ties by store) with a distributed exact rank."""
    latest_index = wri.groupBy("store").agg(
        F.max_by(F.col("weekly_revenue_index"), F.col("week")).alias("latest_index")
    )
    latest_growth = growth.groupBy("store").agg(
        F.max_by(F.col("mom_growth_pct"), F.col("month")).alias("latest_mom_growth_pct")
    )
    out = tiers.join(latest_index, "store", "left").join(latest_growth, "store", "left")
    ranked = with_rank(out, [F.asc_nulls_last("latest_index"), F.asc("store")])
    return ranked.select(
        "store",
        "tier",
        "annual_sales",
        "latest_index",
        "latest_mom_growth_pct",
        F.col("_rank").cast("int").alias("action_rank"),
    )


def promo_by_store_type(fact: DataFrame) -> DataFrame:
    """Per store type over all history: promotion and non-promotion open sales and the
    daily-total promotion lift."""
    known = fact.filter((F.col("open") == 1) & F.col("promo").isNotNull())
    sales = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("sales_promo", "sales_no_promo")]
    return daily_lift(known, ["store_type"]).select("store_type", *sales, "promo_lift")


# Expected-result SQL (DuckDB dialect, over the input tables as views) of the reports.
def _colour_sql(value: str, green: str, amber: str) -> str:
    return f"""CASE WHEN {value} IS NULL THEN NULL WHEN {value} {green} THEN '#1A7A4A'
  WHEN {value} {amber} THEN '#E59B1C' ELSE '#B03A2E' END"""


def _band_sql(value: str, green: str, red: str) -> str:
    return f"""CASE WHEN {value} IS NULL THEN NULL WHEN {value} {green} THEN 'GREEN'
  WHEN {value} {red} THEN 'RED' ELSE 'AMBER' END"""


FORECAST_ERROR_METRICS_SQL = f"""
SELECT model, count(*) AS n_rows,
  CASE WHEN sum(actual_sales) <> 0
       THEN round_even(sum(abs(actual_sales - forecast_sales)) / sum(actual_sales) * 100 * 100, 0) / 100 + 0.0 END
    AS wape_pct,
  CASE WHEN sum(actual_sales) <> 0
       THEN round_even((sum(forecast_sales) - sum(actual_sales)) / sum(actual_sales) * 100 * 100, 0) / 100 + 0.0 END
    AS bias_pct,
  round_even(avg(CASE WHEN actual_sales > 0 THEN abs(actual_sales - forecast_sales) / actual_sales END)
             * 100 * 100, 0) / 100 + 0.0 AS mape_pct
FROM ({LATEST_RUN_SQL}) WHERE forecast_sales IS NOT NULL AND actual_sales IS NOT NULL
GROUP BY model
"""

_STORE_FORECAST_PCTS_SQL = f"""
SELECT store,
  CASE WHEN sum(actual_sales) <> 0 THEN sum(abs(forecast_sales - actual_sales)) / sum(actual_sales) * 100 END
    AS wape_pct,
  CASE WHEN sum(actual_sales) <> 0
       THEN (sum(forecast_sales) - sum(actual_sales)) / sum(actual_sales) * 100 END AS bias_pct
FROM ({LATEST_RUN_SQL}) WHERE forecast_sales IS NOT NULL AND actual_sales IS NOT NULL GROUP BY store
"""

KPI_STATUS_COLORS_SQL = f"""
WITH s AS (SELECT DISTINCT store FROM ({CLEAN_ROWS_SQL})),
g AS (SELECT store, arg_max(mom_growth_pct, month) AS mom_growth_pct FROM ({MOM_GROWTH_CALENDAR_SQL}) GROUP BY 1),
j AS (SELECT s.store, i.revenue_index, g.mom_growth_pct, f.wape_pct
      FROM s LEFT JOIN ({STORE_TREND_INDEX_SQL}) i USING (store) LEFT JOIN g USING (store)
      LEFT JOIN ({_STORE_FORECAST_PCTS_SQL}) f USING (store))
SELECT store, revenue_index, {_colour_sql("revenue_index", ">= 1.05", ">= 0.95")} AS index_color,
  mom_growth_pct, {_colour_sql("mom_growth_pct", "> 5", "> 0")} AS mom_color,
  wape_pct, {_colour_sql("wape_pct", "<= 15", "<= 25")} AS wape_color
FROM j
"""

KPI_STATUS_BANDS_SQL = f"""
WITH s AS (SELECT DISTINCT store FROM ({CLEAN_ROWS_SQL})),
j AS (SELECT s.store, f.wape_pct, f.bias_pct, i.revenue_index
      FROM s LEFT JOIN ({_STORE_FORECAST_PCTS_SQL}) f USING (store)
      LEFT JOIN ({STORE_TREND_INDEX_SQL}) i USING (store))
SELECT store, wape_pct, {_band_sql("wape_pct", "< 20", "> 30")} AS wape_band,
  bias_pct, {_band_sql("abs(bias_pct)", "<= 5", "> 10")} AS bias_band,
  revenue_index, {_band_sql("revenue_index", "> 1.05", "< 0.9")} AS index_band
FROM j
"""

KPI_SCORECARD_SQL = f"""
WITH f AS ({SALES_FACT_SQL}),
sl AS (SELECT DISTINCT year, store_type FROM f),
s AS (SELECT year, store_type, sum(sales) AS sales FROM f WHERE open = 1 GROUP BY 1, 2),
l AS ({daily_lift_sql("year, store_type")}),
e AS ({forecast_error_sql("year, store_type")}),
j AS (SELECT sl.year, sl.store_type, coalesce(s.sales, 0) AS sales, p.sales AS prior_year_sales,
        l.promo_lift * 100 AS promo_lift_pct, e.wape * 100 AS wape_pct
      FROM sl
      LEFT JOIN s ON s.year = sl.year AND s.store_type IS NOT DISTINCT FROM sl.store_type
      LEFT JOIN s p ON p.year = sl.year - 1 AND p.store_type IS NOT DISTINCT FROM sl.store_type
      LEFT JOIN l ON l.year = sl.year AND l.store_type IS NOT DISTINCT FROM sl.store_type
      LEFT JOIN e ON e.year = sl.year AND e.store_type IS NOT DISTINCT FROM sl.store_type),
k AS (SELECT *, CASE WHEN prior_year_sales <> 0 THEN (sales - prior_year_sales) / prior_year_sales * 100 END
        AS yoy_pct FROM j)
SELECT year, store_type, sales, prior_year_sales, yoy_pct, {_band_sql("yoy_pct", "> 5", "< 0")} AS yoy_band,
  promo_lift_pct, {_band_sql("promo_lift_pct", "> 10", "< 0")} AS lift_band,
  wape_pct, {_band_sql("wape_pct", "< 20", "> 30")} AS wape_band
FROM k
"""

STORE_ACTION_LIST_SQL = f"""
WITH t AS ({STORE_TIER_QUANTILE_SQL}),
i AS (SELECT store, arg_max(weekly_revenue_index, week) AS latest_index FROM ({WEEKLY_REVENUE_INDEX_SQL}) GROUP BY 1),
g AS (SELECT store, arg_max(mom_growth_pct, month) AS latest_mom_growth_pct FROM ({MOM_GROWTH_SQL}) GROUP BY 1)
SELECT t.store, t.tier, t.annual_sales, i.latest_index, g.latest_mom_growth_pct,
  CAST(row_number() OVER (ORDER BY i.latest_index ASC NULLS LAST, t.store) AS INTEGER) AS action_rank
FROM t LEFT JOIN i USING (store) LEFT JOIN g USING (store)
"""

PROMO_BY_STORE_TYPE_SQL = f"""
WITH f AS (SELECT * FROM ({SALES_FACT_SQL}) WHERE open = 1 AND promo IS NOT NULL),
s AS (SELECT store_type, coalesce(sum(sales) FILTER (WHERE promo = 1), 0) AS sales_promo,
        coalesce(sum(sales) FILTER (WHERE promo = 0), 0) AS sales_no_promo FROM f GROUP BY 1),
d AS (SELECT store_type, date, promo, sum(sales) AS total FROM f GROUP BY 1, 2, 3),
m AS (SELECT store_type, avg(total) FILTER (WHERE promo = 1) AS p, avg(total) FILTER (WHERE promo = 0) AS n
      FROM d GROUP BY 1)
SELECT s.store_type, s.sales_promo, s.sales_no_promo,
  CASE WHEN m.n <> 0 THEN (m.p - m.n) / m.n END AS promo_lift
FROM s LEFT JOIN m ON s.store_type IS NOT DISTINCT FROM m.store_type
"""
