"""Sliceable measures of the star schema: totals, calendar-window indices, promotion lift from
daily totals, period-over-period growth, year-to-date, forecast error and shares.

Measures that look outside their slice (prior periods, trailing windows, company totals) are
computed on aggregated store-period rows before any store or date filter is applied.
Calendar-day windows are range frames over day numbers; calendar-month offsets are range
frames over month numbers, so gaps in a store's history are handled without a dense spine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.calendar import day_index, month_index, month_start, week_start
from storepulse.functions.numeric import safe_div
from storepulse.functions.status import colour
from storepulse.operators.facts import (
    CLEAN_ROWS_SQL,
    LATEST_FORECASTS_SQL,
    daily_open_sales,
    row_count,
    store_types,
)
from storepulse.operators.kpi import STORE_TIER_QUANTILE_SQL, monthly_sales
from storepulse.operators.star import SALES_FACT_SQL
from storepulse.session import checkpointed


def _is_open():
    return F.col("open") == 1


def slice_rows(measure: DataFrame, where: dict | None = None) -> DataFrame:
    """Apply report slicers to a computed measure: ``where`` maps a grain column (store,
    store_type, year, month, week, promo, ...) to one value or a list of values.

    Slicing after the measure is computed is what makes prior-period, year-to-date, trailing
    and company-wide measures see data outside the slice (the previous month of a sliced
    month, all stores behind a store's share), while additive measures grouped by the sliced
    columns give the same result as filtering first.
    """
    for column, value in (where or {}).items():
        values = value if isinstance(value, (list, tuple, set)) else [value]
        measure = measure.filter(F.col(column).isin(list(values)))
    return measure


def trailing_sums(
    daily: DataFrame, anchors: DataFrame, lower: int, upper: int, value: str = "sales"
) -> DataFrame:
    """For each (store, anchor) the sum of ``value`` over the store's days in
    [anchor + lower, anchor + upper] (calendar days); NULL when no day falls in the frame.

    Anchor rows are unioned into the daily rows with a NULL value and a range window over the
    day number sums the frame, so only days that have rows are stored.
    """
    points = anchors.select("store", "anchor").distinct()
    rows = daily.select(
        "store",
        F.col("date").alias("_day"),
        F.col(value).alias("_v"),
        F.lit(False).alias("_is_anchor"),
    ).unionByName(
        points.select(
            "store",
            F.col("anchor").alias("_day"),
            F.lit(None).cast("double").alias("_v"),
            F.lit(True).alias("_is_anchor"),
        )
    )
    w = Window.partitionBy("store").orderBy(day_index(F.col("_day"))).rangeBetween(lower, upper)
    summed = rows.withColumn("trailing", F.sum("_v").over(w)).filter(F.col("_is_anchor"))
    return summed.select("store", F.col("_day").alias("anchor"), "trailing")


def _dated(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("date").isNotNull())


def calendar_revenue_index(clean: DataFrame) -> DataFrame:
    """Per (store, week): week open sales over a quarter of the open sales in the 28 days ending
    on the week's Monday (inclusive)."""
    weeks = (
        _dated(clean)
        .withColumn("week", week_start(F.col("date")))
        .groupBy("store", "week")
        .agg(F.coalesce(F.sum(F.when(_is_open(), F.col("sales"))), F.lit(0.0)).alias("week_sales"))
    )
    trailing = trailing_sums(
        daily_open_sales(clean), weeks.select("store", F.col("week").alias("anchor")), -27, 0
    )
    out = weeks.join(trailing.withColumnRenamed("anchor", "week"), ["store", "week"], "left")
    rolling = F.coalesce(F.col("trailing"), F.lit(0.0)) / 4.0
    return out.select(
        "store",
        "week",
        "week_sales",
        rolling.alias("rolling_4wk_avg_sales"),
        safe_div(F.col("week_sales"), rolling).alias("revenue_index"),
    )


def trailing_28d_revenue_ratio(clean: DataFrame) -> DataFrame:
    """Per (store, week): week open sales over the open sales of the 28 days before the week's
    last trading day (not divided by 4, so a flat week gives about 0.25)."""
    weeks = (
        _dated(clean)
        .withColumn("week", week_start(F.col("date")))
        .groupBy("store", "week")
        .agg(
            F.max("date").alias("last_date"),
            F.coalesce(F.sum(F.when(_is_open(), F.col("sales"))), F.lit(0.0)).alias("week_sales"),
        )
    )
    trailing = trailing_sums(
        daily_open_sales(clean), weeks.select("store", F.col("last_date").alias("anchor")), -28, -1
    )
    out = weeks.join(trailing.withColumnRenamed("anchor", "last_date"), ["store", "last_date"], "left")
    rolling = F.coalesce(F.col("trailing"), F.lit(0.0))
    return out.select(
        "store",
        "week",
        "last_date",
        "week_sales",
        rolling.alias("revenue_rolling_4w"),
        safe_div(F.col("week_sales"), rolling).alias("revenue_ratio"),
    )


def slice_base_measures(fact: DataFrame, by: list[str]) -> DataFrame:
    """Sales, customers, open rows, average weekly sales (over all weeks of the slice, closed
    ones too), sales per store and per customer for each slice of ``by``.

    Pre-aggregating to (slice, store, week) first keeps the two distinct counts cheap.
    """
    pre = fact.groupBy(*by, "store", "week").agg(
        F.sum(F.when(_is_open(), F.col("sales"))).alias("_s"),
        F.sum(F.when(_is_open(), F.col("customers"))).alias("_c"),
        row_count(fact, _is_open()).alias("_n"),
    )
    agg = pre.groupBy(*by).agg(
        F.coalesce(F.sum("_s"), F.lit(0.0)).alias("total_sales"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("total_customers"),
        F.sum("_n").cast("bigint").alias("open_days"),
        F.count_distinct("week").alias("_weeks"),
        F.count_distinct("store").alias("_stores"),
    )
    return agg.select(
        *by,
        "total_sales",
        "total_customers",
        "open_days",
        F.coalesce(safe_div(F.col("total_sales"), F.col("_weeks")), F.lit(0.0)).alias(
            "avg_weekly_sales"
        ),
        safe_div(F.col("total_sales"), F.col("_stores")).alias("sales_per_store"),
        safe_div(F.col("total_sales"), F.col("total_customers")).alias("sales_per_customer"),
    )


def promo_split_sales(fact: DataFrame, by: list[str]) -> DataFrame:
    """Open sales on promotion and on non-promotion rows per slice; NULL promo is in neither. A
    slice with closed days only has 0 in both."""

    def open_sales(promo: int):
        counted = F.when(_is_open() & (F.col("promo") == promo), F.col("sales"))
        return F.coalesce(F.sum(counted), F.lit(0.0))

    return fact.groupBy(*by).agg(
        open_sales(1).alias("sales_promo"), open_sales(0).alias("sales_no_promo")
    )


def promo_lift_totals(fact: DataFrame, by: list[str]) -> DataFrame:
    """Lift of promotion over non-promotion sales totals, in percent (the totals form)."""
    split = promo_split_sales(fact, by)
    lift = safe_div(F.col("sales_promo") - F.col("sales_no_promo"), F.col("sales_no_promo"))
    return split.withColumn("promo_lift_pct", lift * 100.0)


def daily_lift(fact: DataFrame, by: list[str]) -> DataFrame:
    """Per slice, the totals and the mean daily totals of open sales on promotion and on other dates, and
    the lift between the means. A slice without such dates keeps its row, with NULLs."""
    daily = fact.groupBy(*by, "date", "promo").agg(
        F.sum(F.when(_is_open(), F.col("sales"))).alias("_total")
    )
    promo, other = (F.when(F.col("promo") == flag, F.col("_total")) for flag in (1, 0))
    means = daily.groupBy(*by).agg(
        F.sum(promo).alias("sales_promo"),
        F.sum(other).alias("sales_no_promo"),
        F.avg(promo).alias("avg_promo_day"),
        F.avg(other).alias("avg_no_promo_day"),
    )
    lift = safe_div(F.col("avg_promo_day") - F.col("avg_no_promo_day"), F.col("avg_no_promo_day"))
    return means.withColumn("promo_lift", lift)


def promo_lift_daily(fact: DataFrame, by: list[str]) -> DataFrame:
    """Lift from daily totals: per slice, the mean daily total on promotion dates against the
    mean daily total on non-promotion dates, as a fraction. Open rows with a known promo."""
    known = fact.filter(_is_open() & F.col("promo").isNotNull())
    return daily_lift(known, by).select(*by, "avg_promo_day", "avg_no_promo_day", "promo_lift")


def negative_lift_store_share(fact: DataFrame) -> DataFrame:
    """Per month: stores with any dated clean row, stores whose daily-total lift is negative,
    and their share."""
    return (
        daily_lift(fact, ["store", "month"])
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_stores"),
            F.count_if(F.col("promo_lift") < 0).alias("n_negative"),
        )
        .withColumn("negative_share", F.col("n_negative") / F.col("n_stores"))
    )


def _store_month_open(clean: DataFrame) -> DataFrame:
    """Per (store, month) with any dated clean row: open sales (NULL if no open row)."""
    return (
        _dated(clean)
        .withColumn("month", month_start(F.col("date")))
        .groupBy("store", "month")
        .agg(F.sum(F.when(_is_open(), F.col("sales"))).alias("_open_sales"))
    )


def _month_offset(value: str, months_back: int):
    """The value of the same store ``months_back`` calendar months earlier (NULL if absent)."""
    w = (
        Window.partitionBy("store")
        .orderBy(month_index(F.col("month")))
        .rangeBetween(-months_back, -months_back)
    )
    return F.sum(F.col(value)).over(w)


def mom_growth_calendar(clean: DataFrame) -> DataFrame:
    """Growth against the calendar month before (NULL after a gap or a month without open
    sales), in percent."""
    months = _store_month_open(clean)
    prior = _month_offset("_open_sales", 1)
    sales = F.coalesce(F.col("_open_sales"), F.lit(0.0))
    return months.select(
        "store", "month", sales.alias("sales"), prior.alias("sales_prior_month")
    ).withColumn(
        "mom_growth_pct",
        safe_div(F.col("sales") - F.col("sales_prior_month"), F.col("sales_prior_month")) * 100.0,
    )


def yoy_growth(clean: DataFrame) -> DataFrame:
    """Growth against the same calendar month one year earlier, as a fraction."""
    months = _store_month_open(clean)
    prior = _month_offset("_open_sales", 12)
    sales = F.coalesce(F.col("_open_sales"), F.lit(0.0))
    return months.select(
        "store", "month", sales.alias("sales"), prior.alias("sales_prior_year")
    ).withColumn(
        "yoy_growth",
        safe_div(F.col("sales") - F.col("sales_prior_year"), F.col("sales_prior_year")),
    )


def sales_ytd(clean: DataFrame) -> DataFrame:
    """Per (store, month) with open sales: the month's sales and the running total since
    1 January of that year."""
    months = monthly_sales(clean).withColumn("_year", F.year("month"))
    w = (
        Window.partitionBy("store", "_year")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return months.select("store", "month", "sales", F.sum("sales").over(w).alias("sales_ytd"))


def yoy_growth_ytd(clean: DataFrame, base: str = "ytd") -> DataFrame:
    """Year-to-date sales against year-to-date sales at the same point of the previous year,
    in percent. ``base='period'`` divides by the previous year's same-month sales instead.

    The figure of the previous year is that of its last month with sales up to the same month. If the
    last month with sales a year or more ago lies in a year before that, there is none.
    """
    ytd = sales_ytd(clean)
    if base == "period":
        prior = _month_offset("sales", 12)
    else:
        year_before = (
            Window.partitionBy("store").orderBy(month_index(F.col("month"))).rangeBetween(-23, -12)
        )
        last = F.last(F.struct(F.year("month").alias("year"), "sales_ytd")).over(year_before)
        prior = F.when(last["year"] == F.year("month") - 1, last["sales_ytd"])
    growth = safe_div(F.col("sales_ytd") - F.col("_base"), F.col("_base")) * 100.0
    return ytd.withColumn("_base", prior).select(
        "store",
        "month",
        "sales_ytd",
        F.col("_base").alias("sales_ytd_prior_year"),
        growth.alias("yoy_growth_ytd_pct"),
    )


def typed_forecasts(latest: DataFrame, outlets: DataFrame) -> DataFrame:
    """Latest forecasts with month, year and the lower-cased store type (NULL without one)."""
    return latest.join(store_types(outlets, case="lower"), "store", "left").withColumns(
        {"month": month_start(F.col("date")), "year": F.year(F.col("date"))}
    )


def forecast_error(latest: DataFrame, by: list[str]) -> DataFrame:
    """Forecast total, absolute error (a missing actual counts as 0), actual total, WAPE and
    bias as fractions, and the WAPE target flag (WAPE at most 0.20) per slice."""
    f, a = F.col("forecast_sales"), F.col("actual_sales")
    agg = latest.groupBy(*by).agg(
        F.sum(f).alias("total_forecast"),
        F.sum(F.abs(f - F.coalesce(a, F.lit(0.0)))).alias("abs_forecast_error"),
        F.sum(a).alias("total_actual"),
    )
    wape = safe_div(F.col("abs_forecast_error"), F.col("total_actual"))
    return agg.select(
        *by,
        "total_forecast",
        "abs_forecast_error",
        "total_actual",
        wape.alias("wape"),
        safe_div(F.col("total_forecast") - F.col("total_actual"), F.col("total_actual")).alias(
            "bias"
        ),
        F.when(wape.isNull(), F.lit(None).cast("int"))
        .when(wape <= 0.20, F.lit(1))
        .otherwise(F.lit(0))
        .alias("wape_on_target"),
    )


def forecast_accuracy_all_sales(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Monthly WAPE and bias whose denominator is all open sales of the month, including
    store-days without a forecast."""
    actual = daily_open_sales(clean).withColumnRenamed("sales", "a")
    fc = latest.select("store", "date", F.col("forecast_sales").alias("f"))
    per_month = (
        fc.join(actual, ["store", "date"], "left")
        .withColumn("month", month_start(F.col("date")))
        .groupBy("month")
        .agg(
            F.sum("f").alias("total_forecast"),
            F.sum(F.abs(F.col("f") - F.coalesce(F.col("a"), F.lit(0.0)))).alias("abs_error"),
        )
    )
    sales = (
        actual.withColumn("month", month_start(F.col("date")))
        .groupBy("month")
        .agg(F.sum("a").alias("total_sales"))
    )
    out = per_month.join(sales, "month", "left")
    return out.select(
        "month",
        "total_forecast",
        "abs_error",
        "total_sales",
        (safe_div(F.col("abs_error"), F.col("total_sales")) * 100.0).alias("wape_pct"),
        (
            safe_div(F.col("total_forecast") - F.col("total_sales"), F.col("total_sales")) * 100.0
        ).alias("bias_pct"),
    )


def store_revenue_share(clean: DataFrame) -> DataFrame:
    """Each store's share of company open sales per month. Company sales are summed over all
    stores of the month before any store filter (a partial aggregate per month, joined back;
    the month table is bounded by the calendar). Both read the same checkpointed store-months."""
    months = checkpointed(monthly_sales(clean)).withColumnRenamed("sales", "store_sales")
    company = months.groupBy("month").agg(F.sum("store_sales").alias("company_sales"))
    return months.join(company, "month", "inner").select(
        "store",
        "month",
        "store_sales",
        "company_sales",
        safe_div(F.col("store_sales"), F.col("company_sales")).alias("share"),
    )


def revenue_vs_tier_avg(tiers: DataFrame) -> DataFrame:
    """Store revenue relative to the mean store revenue of its tier. The three tier means are
    a partial aggregate broadcast back to the stores (a tier holds a third of all stores)."""
    tier_avg = tiers.groupBy("tier").agg(F.avg("annual_sales").alias("tier_avg"))
    return tiers.join(F.broadcast(tier_avg), "tier", "inner").select(
        "store",
        "tier",
        "annual_sales",
        "tier_avg",
        safe_div(F.col("annual_sales") - F.col("tier_avg"), F.col("tier_avg")).alias(
            "revenue_vs_tier_avg"
        ),
    )


def store_trend_index(clean: DataFrame) -> DataFrame:
    """Per store over its whole history: average weekly open sales (over the distinct weeks of
    its rows) against a quarter of its open sales in the 28 days ending on its latest week."""
    per_store = (
        _dated(clean)
        .withColumn("week", week_start(F.col("date")))
        .groupBy("store", "week")
        .agg(F.sum(F.when(_is_open(), F.col("sales"))).alias("_s"))
        .groupBy("store")
        .agg(
            F.coalesce(F.sum("_s"), F.lit(0.0)).alias("_total"),
            F.count(F.lit(1)).alias("_weeks"),
            F.max("week").alias("anchor"),
        )
    )
    trailing = trailing_sums(daily_open_sales(clean), per_store, -27, 0)
    rolling = F.coalesce(F.col("trailing"), F.lit(0.0)) / 4.0
    return per_store.join(trailing, ["store", "anchor"], "left").select(
        "store",
        safe_div(safe_div(F.col("_total"), F.col("_weeks")), rolling).alias("revenue_index"),
    )


def stores_by_trend(clean: DataFrame) -> DataFrame:
    """Stores above trend (index over 1.0) and below trend (under 0.95)."""
    idx = store_trend_index(clean)
    return idx.agg(
        F.count(F.lit(1)).alias("n_stores"),
        F.count_if(F.col("revenue_index") > 1.0).alias("stores_above"),
        F.count_if(F.col("revenue_index") < 0.95).alias("stores_below"),
    )


def store_month_detail(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Per (store, month): open sales, the calendar revenue index anchored on the month's
    latest week with its colour, and the store-month daily-total promotion lift."""
    months = (
        _dated(clean)
        .withColumns({"month": month_start(F.col("date")), "week": week_start(F.col("date"))})
        .groupBy("store", "month")
        .agg(
            F.coalesce(F.sum(F.when(_is_open(), F.col("sales"))), F.lit(0.0)).alias("sales"),
            F.count_distinct("week").alias("_weeks"),
            F.max("week").alias("anchor"),
        )
    )
    trailing = trailing_sums(daily_open_sales(clean), months, -27, 0)
    lifts = promo_lift_daily(fact, ["store", "month"]).select("store", "month", "promo_lift")
    rolling = F.coalesce(F.col("trailing"), F.lit(0.0)) / 4.0
    index = safe_div(safe_div(F.col("sales"), F.col("_weeks")), rolling)
    return (
        months.join(trailing, ["store", "anchor"], "left")
        .join(lifts, ["store", "month"], "left")
        .select(
            "store",
            "month",
            "sales",
            index.alias("revenue_index"),
            colour(index, "revenue_index").alias("index_color"),
            "promo_lift",
        )
    )


def store_history(clean: DataFrame, months: int = 12) -> DataFrame:
    """The measures of ``store_month_detail`` for the last ``months`` calendar months of each store,
    counted back from its latest month; a month without a clean row has NULL measures."""
    dated = _dated(clean)
    latest = dated.groupBy("store").agg(F.max(month_start(F.col("date"))).alias("latest"))
    spine = latest.select(
        "store",
        F.explode(
            F.sequence(F.add_months("latest", 1 - months), "latest", F.expr("interval 1 month"))
        ).alias("month"),
    )
    detail = store_month_detail(dated, dated.withColumn("month", month_start(F.col("date"))))
    return spine.join(detail, ["store", "month"], "left")


# Expected-result SQL (DuckDB dialect, over the input tables as views) of the measures.
_DATED_CLEAN = f"(SELECT * FROM ({CLEAN_ROWS_SQL}) WHERE date IS NOT NULL)"
_DAILY_OPEN = f"""(SELECT store, date, sum(sales) AS sales FROM {_DATED_CLEAN} WHERE open = 1
                  GROUP BY 1, 2)"""

CALENDAR_REVENUE_INDEX_SQL = f"""
WITH w AS (SELECT store, CAST(date_trunc('week', date) AS DATE) AS week,
             coalesce(sum(sales) FILTER (WHERE open = 1), 0) AS week_sales
           FROM {_DATED_CLEAN} GROUP BY 1, 2),
r AS (SELECT w.*, coalesce((SELECT sum(d.sales) FROM {_DAILY_OPEN} d
                            WHERE d.store = w.store AND d.date BETWEEN w.week - 27 AND w.week), 0) / 4.0
                  AS rolling_4wk_avg_sales
      FROM w)
SELECT store, week, week_sales, rolling_4wk_avg_sales,
  CASE WHEN rolling_4wk_avg_sales <> 0 THEN week_sales / rolling_4wk_avg_sales END AS revenue_index
FROM r
"""

TRAILING_28D_REVENUE_RATIO_SQL = f"""
WITH w AS (SELECT store, CAST(date_trunc('week', date) AS DATE) AS week, max(date) AS last_date,
             coalesce(sum(sales) FILTER (WHERE open = 1), 0) AS week_sales
           FROM {_DATED_CLEAN} GROUP BY 1, 2),
r AS (SELECT w.*, coalesce((SELECT sum(d.sales) FROM {_DAILY_OPEN} d
                            WHERE d.store = w.store AND d.date BETWEEN w.last_date - 28 AND w.last_date - 1), 0)
                  AS revenue_rolling_4w
      FROM w)
SELECT store, week, last_date, week_sales, revenue_rolling_4w,
  CASE WHEN revenue_rolling_4w <> 0 THEN week_sales / revenue_rolling_4w END AS revenue_ratio
FROM r
"""

SLICE_BASE_MEASURES_SQL = f"""
SELECT year, store_type,
  coalesce(sum(sales) FILTER (WHERE open = 1), 0) AS total_sales,
  CAST(coalesce(sum(customers) FILTER (WHERE open = 1), 0) AS BIGINT) AS total_customers,
  count(*) FILTER (WHERE open = 1) AS open_days,
  coalesce(coalesce(sum(sales) FILTER (WHERE open = 1), 0) / count(DISTINCT week), 0) AS avg_weekly_sales,
  coalesce(sum(sales) FILTER (WHERE open = 1), 0) / count(DISTINCT store) AS sales_per_store,
  CASE WHEN coalesce(sum(customers) FILTER (WHERE open = 1), 0) <> 0
       THEN coalesce(sum(sales) FILTER (WHERE open = 1), 0) / sum(customers) FILTER (WHERE open = 1) END
    AS sales_per_customer
FROM ({SALES_FACT_SQL}) GROUP BY year, store_type
"""

PROMO_LIFT_TOTALS_SQL = f"""
WITH s AS (SELECT year, store_type,
             coalesce(sum(sales) FILTER (WHERE promo = 1 AND open = 1), 0) AS sales_promo,
             coalesce(sum(sales) FILTER (WHERE promo = 0 AND open = 1), 0) AS sales_no_promo
           FROM ({SALES_FACT_SQL}) GROUP BY 1, 2)
SELECT *, CASE WHEN sales_no_promo <> 0 THEN (sales_promo - sales_no_promo) / sales_no_promo * 100 END
  AS promo_lift_pct
FROM s
"""


def daily_lift_sql(keys: str) -> str:
    return f"""
WITH d AS (SELECT {keys}, date, promo, sum(sales) AS total FROM ({SALES_FACT_SQL})
           WHERE open = 1 AND promo IS NOT NULL GROUP BY ALL),
m AS (SELECT {keys}, avg(total) FILTER (WHERE promo = 1) AS avg_promo_day,
        avg(total) FILTER (WHERE promo = 0) AS avg_no_promo_day FROM d GROUP BY ALL)
SELECT *, CASE WHEN avg_no_promo_day <> 0 THEN (avg_promo_day - avg_no_promo_day) / avg_no_promo_day END
  AS promo_lift
FROM m
"""


PROMO_LIFT_DAILY_SQL = daily_lift_sql("store_type, month")

NEGATIVE_LIFT_STORE_SHARE_SQL = f"""
WITH l AS ({daily_lift_sql("store, month")}),
s AS (SELECT DISTINCT store, month FROM ({SALES_FACT_SQL}))
SELECT s.month, count(*) AS n_stores, count(*) FILTER (WHERE l.promo_lift < 0) AS n_negative,
  count(*) FILTER (WHERE l.promo_lift < 0) / count(*) AS negative_share
FROM s LEFT JOIN l USING (store, month) GROUP BY s.month
"""

_STORE_MONTHS = f"""(SELECT store, CAST(date_trunc('month', date) AS DATE) AS month,
                       sum(sales) FILTER (WHERE open = 1) AS open_sales
                     FROM {_DATED_CLEAN} GROUP BY 1, 2)"""

MOM_GROWTH_CALENDAR_SQL = f"""
SELECT m.store, m.month, coalesce(m.open_sales, 0) AS sales, p.open_sales AS sales_prior_month,
  CASE WHEN p.open_sales <> 0 THEN (coalesce(m.open_sales, 0) - p.open_sales) / p.open_sales * 100 END
    AS mom_growth_pct
FROM {_STORE_MONTHS} m LEFT JOIN {_STORE_MONTHS} p
  ON p.store = m.store AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

YOY_GROWTH_SQL = f"""
SELECT m.store, m.month, coalesce(m.open_sales, 0) AS sales, p.open_sales AS sales_prior_year,
  CASE WHEN p.open_sales <> 0 THEN (coalesce(m.open_sales, 0) - p.open_sales) / p.open_sales END AS yoy_growth
FROM {_STORE_MONTHS} m LEFT JOIN {_STORE_MONTHS} p
  ON p.store = m.store AND p.month = CAST(m.month - INTERVAL 12 MONTH AS DATE)
"""

SALES_YTD_SQL = f"""
SELECT store, month, sales,
  sum(sales) OVER (PARTITION BY store, year(month) ORDER BY month) AS sales_ytd
FROM (SELECT store, CAST(date_trunc('month', date) AS DATE) AS month, sum(sales) AS sales
      FROM {_DATED_CLEAN} WHERE open = 1 GROUP BY 1, 2)
"""

YOY_GROWTH_YTD_SQL = f"""
WITH y AS ({SALES_YTD_SQL}),
p AS (SELECT y.store, y.month, y.sales_ytd,
        (SELECT sum(c.sales) FROM {_DATED_CLEAN} c
         WHERE c.store = y.store AND c.open = 1
           AND c.date >= make_date(year(y.month) - 1, 1, 1)
           AND c.date < CAST(y.month - INTERVAL 11 MONTH AS DATE)) AS sales_ytd_prior_year
      FROM y)
SELECT *, CASE WHEN sales_ytd_prior_year <> 0
               THEN (sales_ytd - sales_ytd_prior_year) / sales_ytd_prior_year * 100 END AS yoy_growth_ytd_pct
FROM p
"""

_TYPED_FORECASTS = f"""(SELECT f.*, lower(trim(o.store_type)) AS store_type,
                          CAST(date_trunc('month', f.date) AS DATE) AS month,
                          CAST(year(f.date) AS INTEGER) AS year
                        FROM ({LATEST_FORECASTS_SQL}) f LEFT JOIN outlets o ON f.store = o.store)"""


def forecast_error_sql(keys: str) -> str:
    return f"""
WITH g AS (SELECT {keys}, sum(forecast_sales) AS total_forecast,
             sum(abs(forecast_sales - coalesce(actual_sales, 0))) AS abs_forecast_error,
             sum(actual_sales) AS total_actual
           FROM {_TYPED_FORECASTS} GROUP BY ALL)
SELECT *, CASE WHEN total_actual <> 0 THEN abs_forecast_error / total_actual END AS wape,
  CASE WHEN total_actual <> 0 THEN (total_forecast - total_actual) / total_actual END AS bias,
  CASE WHEN total_actual <> 0 THEN CASE WHEN abs_forecast_error / total_actual <= 0.20 THEN 1 ELSE 0 END END
    AS wape_on_target
FROM g
"""


FORECAST_ERROR_BY_SLICE_SQL = forecast_error_sql("store_type, month")

FORECAST_ACCURACY_ALL_SALES_SQL = f"""
WITH a AS {_DAILY_OPEN},
f AS ({LATEST_FORECASTS_SQL}),
fm AS (SELECT CAST(date_trunc('month', f.date) AS DATE) AS month, sum(f.forecast_sales) AS total_forecast,
         sum(abs(f.forecast_sales - coalesce(a.sales, 0))) AS abs_error
       FROM f LEFT JOIN a USING (store, date) GROUP BY 1),
am AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(sales) AS total_sales FROM a GROUP BY 1)
SELECT fm.month, total_forecast, abs_error, total_sales,
  CASE WHEN total_sales <> 0 THEN abs_error / total_sales * 100 END AS wape_pct,
  CASE WHEN total_sales <> 0 THEN (total_forecast - total_sales) / total_sales * 100 END AS bias_pct
FROM fm LEFT JOIN am USING (month)
"""

STORE_REVENUE_SHARE_SQL = f"""
WITH m AS (SELECT store, CAST(date_trunc('month', date) AS DATE) AS month, sum(sales) AS store_sales
           FROM {_DATED_CLEAN} WHERE open = 1 GROUP BY 1, 2),
c AS (SELECT month, sum(store_sales) AS company_sales FROM m GROUP BY 1)
SELECT m.store, m.month, m.store_sales, c.company_sales,
  CASE WHEN c.company_sales <> 0 THEN m.store_sales / c.company_sales END AS share
FROM m JOIN c USING (month)
"""

REVENUE_VS_TIER_AVG_SQL = f"""
WITH t AS ({STORE_TIER_QUANTILE_SQL}),
a AS (SELECT tier, avg(annual_sales) AS tier_avg FROM t GROUP BY 1)
SELECT t.store, t.tier, t.annual_sales, a.tier_avg,
  CASE WHEN a.tier_avg <> 0 THEN (t.annual_sales - a.tier_avg) / a.tier_avg END AS revenue_vs_tier_avg
FROM t JOIN a USING (tier)
"""

STORE_TREND_INDEX_SQL = f"""
WITH s AS (SELECT store, coalesce(sum(sales) FILTER (WHERE open = 1), 0) AS total,
             count(DISTINCT CAST(date_trunc('week', date) AS DATE)) AS weeks,
             max(CAST(date_trunc('week', date) AS DATE)) AS anchor
           FROM {_DATED_CLEAN} GROUP BY 1),
r AS (SELECT s.*, coalesce((SELECT sum(d.sales) FROM {_DAILY_OPEN} d
                            WHERE d.store = s.store AND d.date BETWEEN s.anchor - 27 AND s.anchor), 0) / 4.0 AS rolling
      FROM s)
SELECT store, CASE WHEN rolling <> 0 THEN (total / weeks) / rolling END AS revenue_index FROM r
"""

STORES_BY_TREND_SQL = f"""
SELECT count(*) AS n_stores, count(*) FILTER (WHERE revenue_index > 1.0) AS stores_above,
  count(*) FILTER (WHERE revenue_index < 0.95) AS stores_below
FROM ({STORE_TREND_INDEX_SQL})
"""

STORE_MONTH_DETAIL_SQL = f"""
WITH m AS (SELECT store, CAST(date_trunc('month', date) AS DATE) AS month,
             coalesce(sum(sales) FILTER (WHERE open = 1), 0) AS sales,
             count(DISTINCT CAST(date_trunc('week', date) AS DATE)) AS weeks,
             max(CAST(date_trunc('week', date) AS DATE)) AS anchor
           FROM {_DATED_CLEAN} GROUP BY 1, 2),
r AS (SELECT m.*, coalesce((SELECT sum(d.sales) FROM {_DAILY_OPEN} d
                            WHERE d.store = m.store AND d.date BETWEEN m.anchor - 27 AND m.anchor), 0) / 4.0 AS rolling
      FROM m),
l AS ({daily_lift_sql("store, month")}),
i AS (SELECT r.store, r.month, r.sales,
        CASE WHEN rolling <> 0 THEN (sales / weeks) / rolling END AS revenue_index FROM r)
SELECT i.store, i.month, i.sales, i.revenue_index,
  CASE WHEN i.revenue_index >= 1.05 THEN '#1A7A4A' WHEN i.revenue_index >= 0.95 THEN '#E59B1C'
       WHEN i.revenue_index IS NOT NULL THEN '#B03A2E' END AS index_color,
  l.promo_lift
FROM i LEFT JOIN l USING (store, month)
"""
