"""Governed KPIs and their SQL-defined variants.

Every KPI starts from clean rows, aggregates to the store-period grain (store-week, store-month
or store) with map-side partial aggregation, and only then applies a per-store window. Windows
therefore see at most one row per store-period, so a store with a huge number of raw rows does
not become one huge task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.calendar import month_start, week_start
from storepulse.functions.metrics import bias_pct, mape_pct, wape_pct
from storepulse.functions.numeric import round_half_even, round_half_up, safe_div
from storepulse.operators.facts import (
    CLEAN_ROWS_SQL,
    LATEST_FORECASTS_SQL,
    STORE_DAY_SERIES_SQL,
    latest_forecasts,
    open_dated,
    row_count,
    store_day_series,
    with_customers,
)
from storepulse.operators.ranking import exact_quantiles, ntile_of_rank, with_rank
from storepulse.session import checkpointed

TIER_NAMES = {1: "Bottom Tier", 2: "Mid Tier", 3: "Top Tier"}


def _tier_name(rank):
    return (
        F.when(rank == 1, F.lit(TIER_NAMES[1]))
        .when(rank == 2, F.lit(TIER_NAMES[2]))
        .when(rank == 3, F.lit(TIER_NAMES[3]))
    )


def weekly_sales(clean: DataFrame) -> DataFrame:
    """Open sales per (store, week)."""
    return (
        open_dated(clean)
        .withColumn("week", week_start(F.col("date")))
        .groupBy("store", "week")
        .agg(F.sum("sales").alias("sales"))
    )


def monthly_sales(clean: DataFrame) -> DataFrame:
    """Open sales per (store, month)."""
    return (
        open_dated(clean)
        .withColumn("month", month_start(F.col("date")))
        .groupBy("store", "month")
        .agg(F.sum("sales").alias("sales"))
    )


def weekly_revenue_index(
    clean: DataFrame, min_periods: int = 2, keep_zero_baseline: bool = False, rounding: str = "even"
) -> DataFrame:
    """Revenue index (see ``index_of_weeks``) of the clean rows' weeks."""
    return index_of_weeks(weekly_sales(clean), min_periods, keep_zero_baseline, rounding)


def index_of_weeks(
    weeks: DataFrame, min_periods: int = 2, keep_zero_baseline: bool = False, rounding: str = "even"
) -> DataFrame:
    """Week sales over the mean of up to four previous observed weeks of the store.

    Rows with fewer than ``min_periods`` previous weeks are dropped. A zero baseline drops the
    row unless ``keep_zero_baseline``, which keeps it with a NULL index. The index is rounded to
    3 decimals, ties to even or (``rounding='up'``) away from zero.
    """
    w = Window.partitionBy("store").orderBy("week").rowsBetween(-4, -1)
    rnd = round_half_even if rounding == "even" else round_half_up
    weeks = weeks.select(
        "store",
        "week",
        "sales",
        F.avg("sales").over(w).alias("rolling_4wk_avg"),
        F.count("sales").over(w).alias("_n_prev"),
    )
    weeks = weeks.filter(F.col("_n_prev") >= min_periods)
    if not keep_zero_baseline:
        weeks = weeks.filter(F.col("rolling_4wk_avg") != 0)
    return weeks.select(
        "store",
        "week",
        "sales",
        "rolling_4wk_avg",
        rnd(safe_div(F.col("sales"), F.col("rolling_4wk_avg")), 3).alias("weekly_revenue_index"),
    )


def weekly_revenue_index_sql(clean: DataFrame) -> DataFrame:
    """SQL variant: one previous week suffices, a zero baseline keeps the row with a NULL index,
    and the index is rounded half away from zero."""
    return weekly_revenue_index(
        clean, min_periods=1, keep_zero_baseline=True, rounding="up"
    ).select(
        "store",
        F.col("week").alias("week_start"),
        F.col("sales").alias("weekly_sales"),
        "rolling_4wk_avg",
        "weekly_revenue_index",
    )


def promo_day_means(clean: DataFrame) -> DataFrame:
    """Per (store, month): mean daily open sales on promotion and on non-promotion days.

    A day's rows (batches, repeats) count as one store-day. Rows with a NULL date or promo are
    ignored. Pre-aggregating to (store, date, promo) keeps the second aggregate small.
    """
    days = (
        open_dated(clean)
        .filter(F.col("promo").isNotNull())
        .groupBy("store", "date", "promo")
        .agg(F.sum("sales").alias("day_sales"))
        .withColumn("month", month_start(F.col("date")))
    )
    promo = F.col("promo") == 1
    no_promo = F.col("promo") == 0
    return days.groupBy("store", "month").agg(
        safe_div(F.sum(F.when(no_promo, F.col("day_sales"))), F.count_if(no_promo)).alias(
            "sales_no_promo"
        ),
        safe_div(F.sum(F.when(promo, F.col("day_sales"))), F.count_if(promo)).alias(
            "sales_promo"
        ),
    )


def promo_lift(clean: DataFrame) -> DataFrame:
    """Governed promotion lift (see ``lift_of_means``) of the clean rows' months."""
    return lift_of_means(promo_day_means(clean))


def lift_of_means(means: DataFrame) -> DataFrame:
    """Promotion lift per store-month in percent, rounded half to even at 2 decimals. Months
    lacking either side, or with a zero non-promotion mean, are dropped."""
    means = means.filter(
        F.col("sales_no_promo").isNotNull()
        & F.col("sales_promo").isNotNull()
        & (F.col("sales_no_promo") != 0)
    )
    lift = (F.col("sales_promo") - F.col("sales_no_promo")) / F.col("sales_no_promo") * 100.0
    return means.select(
        "store",
        "month",
        "sales_no_promo",
        "sales_promo",
        round_half_even(lift, 2).alias("promo_lift_pct"),
    )


def promo_lift_sql(clean: DataFrame) -> DataFrame:
    """SQL variant: means output rounded half away from zero; a zero non-promotion mean keeps
    the row with a NULL lift."""
    means = promo_day_means(clean).filter(
        F.col("sales_no_promo").isNotNull() & F.col("sales_promo").isNotNull()
    )
    lift = safe_div(F.col("sales_promo") - F.col("sales_no_promo"), F.col("sales_no_promo"))
    return means.select(
        "store",
        F.col("month").alias("month_start"),
        round_half_up(F.col("sales_promo"), 2).alias("sales_promo"),
        round_half_up(F.col("sales_no_promo"), 2).alias("sales_no_promo"),
        round_half_up(lift * 100.0, 2).alias("promo_lift_pct"),
    )


def customer_conversion(clean: DataFrame) -> DataFrame:
    """Sales per customer for each store-week over open rows with customers > 0."""
    return conversion_of_weeks(
        with_customers(open_dated(clean))
        .withColumn("week", week_start(F.col("date")))
        .groupBy("store", "week")
        .agg(F.sum("sales").alias("total_sales"), F.sum("customers").alias("total_customers"))
    )


def conversion_of_weeks(weeks: DataFrame) -> DataFrame:
    """``weeks`` with the sales per customer, rounded half to even at 2 decimals."""
    ratio = safe_div(F.col("total_sales"), F.col("total_customers"))
    return weeks.withColumn("sales_per_customer", round_half_even(ratio, 2))


def _with_previous_month(months: DataFrame) -> DataFrame:
    w = Window.partitionBy("store").orderBy("month")
    return months.withColumn("prev_month_sales", F.lag("sales").over(w))


def mom_growth(clean: DataFrame) -> DataFrame:
    """Governed month-over-month growth (see ``growth_of_months``) of the clean rows' months."""
    return growth_of_months(monthly_sales(clean))


def growth_of_months(months: DataFrame) -> DataFrame:
    """Growth against the store's previous observed month, in percent, rounded half to even. The
    first month and months after a zero month are dropped."""
    months = _with_previous_month(months).filter(
        F.col("prev_month_sales").isNotNull() & (F.col("prev_month_sales") != 0)
    )
    growth = (F.col("sales") - F.col("prev_month_sales")) / F.col("prev_month_sales") * 100.0
    return months.select(
        "store",
        "month",
        "sales",
        "prev_month_sales",
        round_half_even(growth, 2).alias("mom_growth_pct"),
    )


def mom_growth_sql(clean: DataFrame) -> DataFrame:
    """SQL variant: every store-month kept; NULL growth for the first month or a zero previous
    month; rounded half away from zero."""
    growth = safe_div(F.col("sales") - F.col("prev_month_sales"), F.col("prev_month_sales"))
    return _with_previous_month(monthly_sales(clean)).select(
        "store",
        F.col("month").alias("month_start"),
        F.col("sales").alias("monthly_sales"),
        "prev_month_sales",
        round_half_up(growth * 100.0, 2).alias("mom_growth_pct"),
    )


def store_totals(clean: DataFrame) -> DataFrame:
    """All-history open sales per store (rows with a NULL date included)."""
    return (
        clean.filter(F.col("open") == 1)
        .groupBy("store")
        .agg(F.sum("sales").alias("annual_sales"))
    )


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row of ``df``.

    A global aggregate without grouping keys has exactly one row, so broadcasting it is bounded
    by construction; the join emits one output row per input row.
    """
    return df.join(F.broadcast(scalars), how="inner")


def store_tier_quantile(clean: DataFrame) -> DataFrame:
    """Governed tiers: store totals cut at the exact 1/3 and 2/3 quantiles (linear
    interpolation). Totals at or below the first edge are Bottom, at or below the second Mid,
    the rest Top; equal totals share a tier.

    Edges and tiers read the same checkpointed totals, so a store that is an edge itself never
    differs from it in the last digit. The edges come from a distributed exact quantile, so the store dimension may grow with
    the data without one task holding every store total.
    """
    totals = checkpointed(store_totals(clean))
    edges = exact_quantiles(totals, "annual_sales", {"_q1": 1.0 / 3.0, "_q2": 2.0 / 3.0}).select(
        "_q1", "_q2"
    )
    tier = (
        F.when(F.col("annual_sales") <= F.col("_q1"), F.lit(TIER_NAMES[1]))
        .when(F.col("annual_sales") <= F.col("_q2"), F.lit(TIER_NAMES[2]))
        .otherwise(F.lit(TIER_NAMES[3]))
    )
    return attach_scalars(totals, edges).select("store", "annual_sales", tier.alias("tier"))


def _ntile_tiers(totals: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Equal-count terciles by (value, store) within ``by`` from a distributed exact rank."""
    ranked = with_rank(totals, [F.col(value), F.col("store")], by)
    return ranked.withColumn(
        "tier_rank", ntile_of_rank(F.col("_rank"), F.col("_group_n"), 3)
    ).withColumn("performance_tier", _tier_name(F.col("tier_rank")))


def store_tier_ntile(clean: DataFrame) -> DataFrame:
    """SQL tiers: equal-count terciles of store totals, ties broken by store id, earlier groups
    taking the extra stores."""
    totals = store_totals(clean).withColumnRenamed("annual_sales", "total_annual_sales")
    return _ntile_tiers(totals, "total_annual_sales", []).select(
        "store", "total_annual_sales", "tier_rank", "performance_tier"
    )


def store_tier_by_year(clean: DataFrame) -> DataFrame:
    """Equal-count terciles of store totals computed separately per calendar year."""
    totals = (
        open_dated(clean)
        .withColumn("year", F.year(F.col("date")))
        .groupBy("year", "store")
        .agg(F.sum("sales").alias("total_sales"))
    )
    return _ntile_tiers(totals, "total_sales", ["year"]).select(
        "year", "store", "total_sales", "tier_rank", "performance_tier"
    )


def forecast_accuracy_by_promo(clean: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Forecast accuracy per the actuals' promo flag: latest forecasts joined to open store-day
    actuals; WAPE, bias and MAPE (over actual != 0), rounded half away from zero."""
    actual = store_day_series(clean).withColumnRenamed("sales", "a")
    fc = latest_forecasts(forecasts).select("store", "date", F.col("forecast_sales").alias("f"))
    joined = actual.join(fc, ["store", "date"], "inner")
    a, f = F.col("a"), F.col("f")
    return joined.groupBy("promo").agg(
        F.count(F.lit(1)).alias("n_rows"),
        round_half_up(wape_pct(a, f), 2).alias("wape_pct"),
        round_half_up(bias_pct(a, f, rowwise=True), 2).alias("bias_pct"),
        round_half_up(mape_pct(a, f, positive_only=False), 2).alias("mape_pct"),
    )


def promo_lift_by_region(clean: DataFrame, outlets: DataFrame) -> DataFrame:
    """Promotion lift per outlet region and month: mean daily open sales of the region's
    promotion store-days against its non-promotion store-days, pooled over its stores, in
    percent rounded half to even at 2 decimals. Stores missing from the store master fall in a
    NULL region; a month lacking either side, or with a zero non-promotion mean, has a NULL
    lift. The day counts behind each mean are kept.

    Sales are reduced to (store, month, promo) sums and day counts before the store master
    join, so the join and the regional aggregate see at most two rows per store-month.
    """
    per_store = (
        open_dated(clean)
        .filter(F.col("promo").isNotNull())
        .groupBy("store", "date", "promo")
        .agg(F.sum("sales").alias("day_sales"))
        .withColumn("month", month_start(F.col("date")))
        .groupBy("store", "month", "promo")
        .agg(F.sum("day_sales").alias("sales"), F.count(F.lit(1)).alias("days"))
    )
    promo = F.col("promo") == 1
    no_promo = F.col("promo") == 0
    regional = (
        per_store.join(outlets.select("store", "region"), "store", "left")
        .groupBy("region", "month")
        .agg(
            F.coalesce(F.sum(F.when(promo, F.col("days"))), F.lit(0)).alias("promo_days"),
            F.coalesce(F.sum(F.when(no_promo, F.col("days"))), F.lit(0)).alias("no_promo_days"),
            F.sum(F.when(promo, F.col("sales"))).alias("_promo_sales"),
            F.sum(F.when(no_promo, F.col("sales"))).alias("_no_promo_sales"),
        )
        .withColumns(
            {
                "sales_promo": safe_div(F.col("_promo_sales"), F.col("promo_days")),
                "sales_no_promo": safe_div(F.col("_no_promo_sales"), F.col("no_promo_days")),
            }
        )
    )
    lift = safe_div(F.col("sales_promo") - F.col("sales_no_promo"), F.col("sales_no_promo"))
    return regional.select(
        "region",
        "month",
        "promo_days",
        "no_promo_days",
        "sales_promo",
        "sales_no_promo",
        round_half_even(lift * 100.0, 2).alias("promo_lift_pct"),
    )


def forecast_run_accuracy_by_week(forecasts: DataFrame) -> DataFrame:
    """Accuracy of every forecast run per forecast week (weeks start on Monday): WAPE, bias and
    MAPE (over actual > 0) of the run's forecasts against the actuals scored with them, rounded
    half away from zero at 2 decimals, to follow forecast quality from run to run.

    Only rows with both values known count. A run writes one row per store-day; repeats of a
    (run, store, date) collapse to one row, the latest by created_at (then the greater
    forecast and actual), so a re-delivered run is not counted twice. The collapse is a
    sort-based aggregate with a map-side partial step; the weekly aggregate is a small hash
    aggregate.
    """
    known = forecasts.filter(
        F.col("run_id").isNotNull()
        & F.col("date").isNotNull()
        & F.col("forecast_sales").isNotNull()
        & F.col("actual_sales").isNotNull()
    )
    rows = known.groupBy("run_id", "store", "date").agg(
        F.max_by(
            F.struct("forecast_sales", "actual_sales"),
            F.struct("created_at", "forecast_sales", "actual_sales"),
        ).alias("_row")
    )
    a, f = F.col("_row.actual_sales"), F.col("_row.forecast_sales")
    return (
        rows.withColumn("week", week_start(F.col("date")))
        .groupBy("run_id", "week")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("store").alias("n_stores"),
            round_half_up(wape_pct(a, f), 2).alias("wape_pct"),
            round_half_up(bias_pct(a, f, rowwise=True), 2).alias("bias_pct"),
            round_half_up(mape_pct(a, f), 2).alias("mape_pct"),
        )
    )


def _with_median(lift: DataFrame) -> DataFrame:
    """The lift rows with their exact median attached (NULL median for no rows)."""
    median = exact_quantiles(lift, "promo_lift_pct", {"_median": 0.5}).select("_median")
    return lift.select("promo_lift_pct").join(F.broadcast(median), how="left")


def kpi_run_summary(
    clean: DataFrame,
    wri: DataFrame,
    lift: DataFrame,
    conversion: DataFrame,
    growth: DataFrame,
    tiers: DataFrame,
) -> DataFrame:
    """Long-form run summary (kpi, metric, value) over the five governed KPI tables."""

    def one(kpi: str, df: DataFrame, metrics: dict) -> DataFrame:
        row = df.agg(*[expr.cast("double").alias(name) for name, expr in metrics.items()])
        stack = ", ".join(f"'{name}', `{name}`" for name in metrics)
        return row.selectExpr(
            f"'{kpi}' AS kpi", f"stack({len(metrics)}, {stack}) AS (metric, value)"
        )

    parts = [
        one(
            "clean",
            clean,
            {"rows": row_count(clean), "stores": F.count_distinct(F.col("store"))},
        ),
        one(
            "weekly_revenue_index",
            wri,
            {"rows": F.count(F.lit(1)), "mean_index": F.avg("weekly_revenue_index")},
        ),
        one(
            "promo_lift",
            _with_median(lift),
            {"rows": F.count(F.lit(1)), "median_lift_pct": F.max("_median")},
        ),
        one(
            "customer_conversion",
            conversion,
            {
                "rows": F.count(F.lit(1)),
                "mean_sales_per_customer": F.avg("sales_per_customer"),
            },
        ),
        one(
            "mom_growth",
            growth,
            {"rows": F.count(F.lit(1)), "mean_growth_pct": F.avg("mom_growth_pct")},
        ),
        one(
            "store_tier_quantile",
            tiers,
            {name: F.count_if(F.col("tier") == name) for name in TIER_NAMES.values()},
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Expected-result SQL (DuckDB dialect, over the input tables as views) of the KPIs.
_OPEN_CLEAN = f"(SELECT * FROM ({CLEAN_ROWS_SQL}) WHERE open = 1 AND date IS NOT NULL)"

_WEEKS_SQL = f"""
SELECT store, CAST(date_trunc('week', date) AS DATE) AS week, sum(sales) AS sales
FROM {_OPEN_CLEAN} GROUP BY 1, 2
"""

_WEEKS_WINDOWED_SQL = f"""
SELECT store, week, sales,
  avg(sales) OVER (PARTITION BY store ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_4wk_avg,
  count(sales) OVER (PARTITION BY store ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS n_prev
FROM ({_WEEKS_SQL})
"""

WEEKLY_REVENUE_INDEX_SQL = f"""
SELECT store, week, sales, rolling_4wk_avg,
       round_even(sales / rolling_4wk_avg * 1000, 0) / 1000 + 0.0 AS weekly_revenue_index
FROM ({_WEEKS_WINDOWED_SQL})
WHERE n_prev >= 2 AND rolling_4wk_avg <> 0
"""

WEEKLY_REVENUE_INDEX_SQL_VARIANT_SQL = f"""
SELECT store, week AS week_start, sales AS weekly_sales, rolling_4wk_avg,
       CASE WHEN rolling_4wk_avg <> 0 THEN round(sales / rolling_4wk_avg * 1000) / 1000 + 0.0 END
         AS weekly_revenue_index
FROM ({_WEEKS_WINDOWED_SQL})
WHERE n_prev >= 1
"""

_PROMO_MEANS_SQL = f"""
WITH d AS (
  SELECT store, CAST(date_trunc('month', date) AS DATE) AS month, promo, date, sum(sales) AS s
  FROM {_OPEN_CLEAN} WHERE promo IS NOT NULL GROUP BY 1, 2, 3, 4),
m AS (SELECT store, month, promo, sum(s) / count(*) AS mean_sales FROM d GROUP BY 1, 2, 3)
SELECT n.store, n.month, n.mean_sales AS sales_no_promo, p.mean_sales AS sales_promo
FROM m n JOIN m p ON n.store = p.store AND n.month = p.month AND n.promo = 0 AND p.promo = 1
"""

PROMO_LIFT_SQL = f"""
SELECT store, month, sales_no_promo, sales_promo,
  round_even((sales_promo - sales_no_promo) / sales_no_promo * 100 * 100, 0) / 100 + 0.0 AS promo_lift_pct
FROM ({_PROMO_MEANS_SQL}) WHERE sales_no_promo <> 0
"""

PROMO_LIFT_SQL_VARIANT_SQL = f"""
SELECT store, month AS month_start,
  round(sales_promo * 100) / 100 + 0.0 AS sales_promo,
  round(sales_no_promo * 100) / 100 + 0.0 AS sales_no_promo,
  CASE WHEN sales_no_promo <> 0
       THEN round((sales_promo - sales_no_promo) / sales_no_promo * 100 * 100) / 100 + 0.0 END
    AS promo_lift_pct
FROM ({_PROMO_MEANS_SQL})
"""

CUSTOMER_CONVERSION_SQL = f"""
SELECT store, CAST(date_trunc('week', date) AS DATE) AS week, sum(sales) AS total_sales,
  CAST(sum(customers) AS BIGINT) AS total_customers,
  round_even(sum(sales) / sum(customers) * 100, 0) / 100 + 0.0 AS sales_per_customer
FROM {_OPEN_CLEAN} WHERE customers > 0 GROUP BY 1, 2
"""

_MONTHS_SQL = f"""
SELECT store, month, sales, lag(sales) OVER (PARTITION BY store ORDER BY month) AS prev_month_sales
FROM (SELECT store, CAST(date_trunc('month', date) AS DATE) AS month, sum(sales) AS sales
      FROM {_OPEN_CLEAN} GROUP BY 1, 2)
"""

MOM_GROWTH_SQL = f"""
SELECT store, month, sales, prev_month_sales,
  round_even((sales - prev_month_sales) / prev_month_sales * 100 * 100, 0) / 100 + 0.0 AS mom_growth_pct
FROM ({_MONTHS_SQL}) WHERE prev_month_sales IS NOT NULL AND prev_month_sales <> 0
"""

MOM_GROWTH_SQL_VARIANT_SQL = f"""
SELECT store, month AS month_start, sales AS monthly_sales, prev_month_sales,
  CASE WHEN prev_month_sales <> 0
       THEN round((sales - prev_month_sales) / prev_month_sales * 100 * 100) / 100 + 0.0 END AS mom_growth_pct
FROM ({_MONTHS_SQL})
"""

_TOTALS_SQL = f"""
SELECT store, sum(sales) AS annual_sales FROM ({CLEAN_ROWS_SQL}) WHERE open = 1 GROUP BY store
"""

STORE_TIER_QUANTILE_SQL = f"""
WITH t AS ({_TOTALS_SQL}),
e AS (SELECT quantile_cont(annual_sales, 1.0 / 3) AS q1, quantile_cont(annual_sales, 2.0 / 3) AS q2 FROM t)
SELECT store, annual_sales,
  CASE WHEN annual_sales <= q1 THEN 'Bottom Tier' WHEN annual_sales <= q2 THEN 'Mid Tier' ELSE 'Top Tier' END AS tier
FROM t, e
"""

STORE_TIER_NTILE_SQL = f"""
SELECT store, annual_sales AS total_annual_sales, tier_rank,
  CASE tier_rank WHEN 1 THEN 'Bottom Tier' WHEN 2 THEN 'Mid Tier' ELSE 'Top Tier' END AS performance_tier
FROM (SELECT *, CAST(ntile(3) OVER (ORDER BY annual_sales, store) AS INTEGER) AS tier_rank FROM ({_TOTALS_SQL}))
"""

STORE_TIER_BY_YEAR_SQL = f"""
SELECT year, store, total_sales, tier_rank,
  CASE tier_rank WHEN 1 THEN 'Bottom Tier' WHEN 2 THEN 'Mid Tier' ELSE 'Top Tier' END AS performance_tier
FROM (SELECT *, CAST(ntile(3) OVER (PARTITION BY year ORDER BY total_sales, store) AS INTEGER) AS tier_rank
      FROM (SELECT CAST(year(date) AS INTEGER) AS year, store, sum(sales) AS total_sales
            FROM {_OPEN_CLEAN} GROUP BY 1, 2))
"""

FORECAST_ACCURACY_BY_PROMO_SQL = f"""
WITH a AS ({STORE_DAY_SERIES_SQL}),
f AS ({LATEST_FORECASTS_SQL}),
j AS (SELECT a.promo, a.sales AS a, f.forecast_sales AS f FROM a JOIN f USING (store, date))
SELECT promo, count(*) AS n_rows,
  CASE WHEN sum(a) <> 0 THEN round(sum(abs(a - f)) / sum(a) * 100 * 100) / 100 + 0.0 END AS wape_pct,
  CASE WHEN sum(a) <> 0 THEN round(sum(f - a) / sum(a) * 100 * 100) / 100 + 0.0 END AS bias_pct,
  round(avg(CASE WHEN a <> 0 THEN abs(a - f) / a END) * 100 * 100) / 100 + 0.0 AS mape_pct
FROM j GROUP BY promo
"""

PROMO_LIFT_BY_REGION_SQL = f"""
WITH d AS (
  SELECT store, CAST(date_trunc('month', date) AS DATE) AS month, promo, date, sum(sales) AS s
  FROM {_OPEN_CLEAN} WHERE promo IS NOT NULL GROUP BY 1, 2, 3, 4),
r AS (
  SELECT o.region, d.month,
    count(*) FILTER (WHERE d.promo = 1) AS promo_days,
    count(*) FILTER (WHERE d.promo = 0) AS no_promo_days,
    sum(d.s) FILTER (WHERE d.promo = 1) AS promo_sales,
    sum(d.s) FILTER (WHERE d.promo = 0) AS no_promo_sales
  FROM d LEFT JOIN outlets o USING (store) GROUP BY 1, 2),
m AS (
  SELECT region, month, promo_days, no_promo_days,
    CASE WHEN promo_days > 0 THEN promo_sales / promo_days END AS sales_promo,
    CASE WHEN no_promo_days > 0 THEN no_promo_sales / no_promo_days END AS sales_no_promo
  FROM r)
SELECT region, month, promo_days, no_promo_days, sales_promo, sales_no_promo,
  CASE WHEN sales_no_promo <> 0
       THEN round_even((sales_promo - sales_no_promo) / sales_no_promo * 100 * 100, 0) / 100 + 0.0
  END AS promo_lift_pct
FROM m
"""

FORECAST_RUN_ACCURACY_BY_WEEK_SQL = """
WITH k AS (
  SELECT run_id, store, date, created_at, forecast_sales AS f, actual_sales AS a,
    row_number() OVER (PARTITION BY run_id, store, date
                       ORDER BY created_at DESC, forecast_sales DESC, actual_sales DESC) AS rn
  FROM demand_forecasts
  WHERE run_id IS NOT NULL AND date IS NOT NULL AND forecast_sales IS NOT NULL
    AND actual_sales IS NOT NULL)
SELECT run_id, CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS n_rows,
  count(DISTINCT store) AS n_stores,
  CASE WHEN sum(a) <> 0 THEN round(sum(abs(a - f)) / sum(a) * 100 * 100) / 100 + 0.0 END AS wape_pct,
  CASE WHEN sum(a) <> 0 THEN round(sum(f - a) / sum(a) * 100 * 100) / 100 + 0.0 END AS bias_pct,
  round(avg(CASE WHEN a > 0 THEN abs(a - f) / a END) * 100 * 100) / 100 + 0.0 AS mape_pct
FROM k WHERE rn = 1 GROUP BY 1, 2
"""
