"""Exploratory statistics: the tables of numbers behind the exploration charts.

Inputs are the clean rows, the store master and the governed KPI tables. Store-type and month
groupings have few groups, so their final windows (ranks, overall means) are over a handful of
rows; everything fact-sized is aggregated with partial aggregation first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.calendar import month_name, month_start
from storepulse.operators.facts import CLEAN_ROWS_SQL, open_dated, row_count, store_types
from storepulse.operators.ranking import exact_quantiles
from storepulse.operators.kpi import (
    CUSTOMER_CONVERSION_SQL,
    MOM_GROWTH_SQL,
    PROMO_LIFT_SQL,
    STORE_TIER_QUANTILE_SQL,
    WEEKLY_REVENUE_INDEX_SQL,
    attach_scalars,
)

TIER_ORDER = [("Top Tier", 1), ("Mid Tier", 2), ("Bottom Tier", 3)]


def dataset_overview(clean: DataFrame) -> DataFrame:
    """Rows, distinct stores, first and last non-NULL date of the clean fact."""
    return clean.agg(
        row_count(clean).cast("bigint").alias("n_rows"),
        F.count_distinct("store").alias("n_stores"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def revenue_by_store_type(clean: DataFrame, outlets: DataFrame) -> DataFrame:
    """Total and mean daily open revenue per upper-cased store type, largest total first.

    Rows of stores without a master row or type are left out. If the master has no store_type
    column there is nothing to group by and the result is empty.
    """
    if "store_type" not in outlets.columns:
        return clean.sparkSession.createDataFrame(
            [], "store_type string, total_revenue double, avg_daily_sales double, revenue_rank int"
        )
    types = store_types(outlets, case="upper").filter(F.col("store_type").isNotNull())
    open_rows = clean.filter(F.col("open") == 1)
    per_day = open_rows.groupBy("store", "date").agg(F.sum("sales").alias("sales"))
    by_type = (
        per_day.join(types, "store", "inner")
        .groupBy("store_type")
        .agg(
            F.sum("sales").alias("total_revenue"),
            F.count(F.col("date")).alias("_n_days"),
        )
    )
    rank = F.row_number().over(Window.orderBy(F.desc("total_revenue"), F.asc("store_type")))
    return by_type.select(
        "store_type",
        "total_revenue",
        F.try_divide(F.col("total_revenue"), F.col("_n_days")).alias("avg_daily_sales"),
        rank.alias("revenue_rank"),
    )


def monthly_revenue_trend(clean: DataFrame) -> DataFrame:
    """Open revenue per calendar (year, month) over all stores."""
    return (
        open_dated(clean)
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.sum("sales").alias("sales"))
    )


def seasonality_profile(clean: DataFrame, grain: str = "month_of_year") -> DataFrame:
    """Mean open sales per store-day for each month of the year (pooled across years), its
    short name and the unweighted mean of the monthly means. ``grain='year_month'`` keeps
    years apart instead."""
    days = open_dated(clean).groupBy("store", "date").agg(F.sum("sales").alias("sales"))
    if grain == "year_month":
        keys = [month_start(F.col("date")).alias("month_start")]
    else:
        keys = [F.month("date").alias("month")]
    by_month = days.groupBy(*keys).agg((F.sum("sales") / F.count(F.lit(1))).alias("mean_sales"))
    name_src = F.col("month") if grain != "year_month" else F.month("month_start")
    months = Window.partitionBy()  # one row a month
    return by_month.select(
        *(["month"] if grain != "year_month" else ["month_start"]),
        month_name(name_src).alias("month_name"),
        "mean_sales",
        F.avg("mean_sales").over(months).alias("overall_mean"),
    )


def seasonal_peak_trough(profile: DataFrame) -> DataFrame:
    """Months with the highest and lowest mean sales; the earliest month wins a tie."""
    peak = F.min_by(F.col("month"), F.struct(-F.col("mean_sales"), F.col("month")))
    trough = F.min_by(F.col("month"), F.struct(F.col("mean_sales"), F.col("month")))
    one = profile.agg(
        peak.alias("peak_month"), trough.alias("trough_month"), F.count(F.lit(1)).alias("_n")
    ).filter(F.col("_n") > 0)
    return one.select(
        "peak_month",
        month_name(F.col("peak_month")).alias("peak_name"),
        "trough_month",
        month_name(F.col("trough_month")).alias("trough_name"),
    )


def promo_lift_trimmed(lift: DataFrame, outlets: DataFrame, low=-60.0, high=250.0) -> DataFrame:
    """Store-month lifts within [low, high] with the upper-cased store type attached."""
    return (
        lift.filter(F.col("promo_lift_pct").between(low, high))
        .join(store_types(outlets, case="upper"), "store", "left")
        .select("store", "month", "promo_lift_pct", "store_type")
    )


def promo_lift_summary(trimmed: DataFrame) -> DataFrame:
    """Row count, exact median lift and the percent of store-months with a negative lift.
    The median is a distributed exact quantile (all store-months form one group)."""
    n = F.count(F.lit(1))
    counts = trimmed.agg(
        n.alias("n_rows"),
        F.try_divide(F.count_if(F.col("promo_lift_pct") < 0) * 100.0, n).alias(
            "negative_share_pct"
        ),
    )
    median = exact_quantiles(trimmed, "promo_lift_pct", {"median_lift_pct": 0.5}).select(
        "median_lift_pct"
    )
    return counts.join(F.broadcast(median), how="left").select(
        "n_rows", "median_lift_pct", "negative_share_pct"
    )


def promo_lift_histogram(trimmed: DataFrame, bins: int = 60) -> DataFrame:
    """``bins`` equal-width bins over the observed lift range, empty bins included; the last bin
    also holds the maximum. No rows for empty input."""
    value = F.col("promo_lift_pct")
    stats = trimmed.agg(F.min(value).alias("_mn"), F.max(value).alias("_mx")).filter(
        F.col("_mn").isNotNull()
    )
    same = F.col("_mn") == F.col("_mx")
    rng = stats.select(
        F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("lo"),
        F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / float(bins))
    binned = (
        attach_scalars(trimmed.select(value), rng)
        .withColumn(
            "bin",
            F.least(
                F.floor((value - F.col("lo")) / F.col("width")).cast("int") + 1, F.lit(bins)
            ),
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    spine = attach_scalars(
        trimmed.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), rng
    )
    return (
        spine.join(binned, "bin", "left")
        .select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_start"),
            F.when(F.col("bin") == bins, F.col("hi"))
            .otherwise(F.col("lo") + F.col("bin") * F.col("width"))
            .alias("bin_end"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        )
    )


def promo_lift_box_stats(trimmed: DataFrame) -> DataFrame:
    """Per store type: quartiles (linear interpolation), whiskers at the furthest lifts within
    1.5 IQR of the box, the outlier count, and the rank of the median (highest first).

    A store type may hold a large share of all store-months, so the quartiles are distributed
    exact quantiles and the whiskers and outliers are partial aggregates over a join with the
    one-row-per-type quartile table."""
    typed = trimmed.filter(F.col("store_type").isNotNull())
    value = F.col("promo_lift_pct")
    quart = exact_quantiles(
        typed, "promo_lift_pct", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["store_type"]
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = (
        typed.join(quart.select("store_type", "q1", "q3", "iqr"), "store_type", "inner")
        .groupBy("store_type")
        .agg(
            F.min(F.when(value >= lo_fence, value)).alias("lower_whisker"),
            F.max(F.when(value <= hi_fence, value)).alias("upper_whisker"),
        )
    )
    outliers = (
        typed.join(whiskers, "store_type", "inner")
        .groupBy("store_type")
        .agg(
            F.count_if(
                (value < F.col("lower_whisker")) | (value > F.col("upper_whisker"))
            ).alias("n_outliers")
        )
    )
    rank = F.row_number().over(Window.orderBy(F.desc("median"), F.asc("store_type")))
    return (
        quart.join(whiskers, "store_type").join(outliers, "store_type")
        .select(
            "store_type",
            "n_rows",
            "q1",
            "median",
            "q3",
            "lower_whisker",
            "upper_whisker",
            "n_outliers",
            rank.alias("median_rank"),
        )
    )


def promo_lift_quantiles_approx(trimmed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per store type with a bounded-memory sketch; each result is an
    observed lift whose rank is within n / ``accuracy`` of the exact rank."""
    value = F.col("promo_lift_pct")
    qs = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (
        trimmed.filter(F.col("store_type").isNotNull())
        .groupBy("store_type")
        .agg(F.count(F.lit(1)).alias("n_rows"), qs.alias("_q"))
        .select(
            "store_type",
            "n_rows",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
        )
    )


def tier_benchmark(tiers: DataFrame, conversion: DataFrame, wri: DataFrame) -> DataFrame:
    """Per quantile tier: unweighted means of sales per customer and weekly sales (conversion
    rows) and of the weekly revenue index. Always three rows; a tier missing from either KPI
    table shows 0 in all three measures."""
    tier_of = tiers.select("store", "tier")
    conv = (
        conversion.join(tier_of, "store", "inner")
        .groupBy("tier")
        .agg(
            F.avg("sales_per_customer").alias("avg_sales_per_customer"),
            F.avg("total_sales").alias("avg_weekly_sales"),
        )
    )
    idx = (
        wri.join(tier_of, "store", "inner")
        .groupBy("tier")
        .agg(F.avg("weekly_revenue_index").alias("avg_revenue_index"))
    )
    both = conv.join(idx, "tier", "inner")
    names = tiers.sparkSession.createDataFrame(TIER_ORDER, "tier string, tier_order int")
    present = F.col("avg_revenue_index").isNotNull() & F.col("avg_weekly_sales").isNotNull()
    return names.join(both, "tier", "left").select(
        "tier",
        "tier_order",
        *[
            F.when(present, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.lit(0.0)).alias(c)
            for c in ("avg_sales_per_customer", "avg_weekly_sales", "avg_revenue_index")
        ],
    )


def mom_volatility(growth: DataFrame) -> DataFrame:
    """Per month: store count, mean and sample deviation of growth and the mean +/- 1 sd band,
    with the mean of monthly means and the largest deviation on every row."""
    per_month = growth.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_stores"),
        F.avg("mom_growth_pct").alias("avg_growth_pct"),
        F.stddev_samp("mom_growth_pct").alias("std_growth_pct"),
    )
    months = Window.partitionBy()  # one row a month
    return per_month.select(
        "month",
        "n_stores",
        "avg_growth_pct",
        "std_growth_pct",
        (F.col("avg_growth_pct") - F.col("std_growth_pct")).alias("band_low"),
        (F.col("avg_growth_pct") + F.col("std_growth_pct")).alias("band_high"),
        F.avg("avg_growth_pct").over(months).alias("overall_avg_pct"),
        F.max("std_growth_pct").over(months).alias("max_std_pct"),
    )


def top_stores_by_index(wri: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` stores with the highest mean weekly revenue index (lower id wins ties).
    A top-k: Spark plans it as a distributed TakeOrderedAndProject."""
    means = wri.groupBy("store").agg(F.avg("weekly_revenue_index").alias("mean_index"))
    top = means.orderBy(F.desc("mean_index"), F.asc("store")).limit(top_n)
    rank = F.row_number().over(Window.orderBy(F.desc("mean_index"), F.asc("store")))
    return top.select(rank.alias("index_rank"), "store", "mean_index")


def index_heatmap(wri: DataFrame, top: DataFrame, last_months: int = 18) -> DataFrame:
    """Mean index per (store, month of the week's Monday) for the top stores, over the latest
    ``last_months`` months that have values. Long form."""
    cells = (
        wri.join(top.select("store"), "store", "left_semi")
        .withColumn("month", month_start(F.col("week")))
        .groupBy("store", "month")
        .agg(F.avg("weekly_revenue_index").alias("mean_index"))
    )
    months = cells.select("month").distinct()
    keep = months.withColumn(
        "_r", F.row_number().over(Window.orderBy(F.desc("month")))
    ).filter(F.col("_r") <= last_months)
    return cells.join(keep.select("month"), "month", "left_semi").select(
        "store", "month", "mean_index"
    )


def index_heatmap_wide(cells: DataFrame) -> DataFrame:
    """The heatmap as drawn: one row per store, one column per kept month (named yyyy-MM-dd,
    oldest first), NULL where the store has no value. The month list is at most the number of
    kept months, so collecting it to name the columns is bounded."""
    months = [r[0] for r in cells.select("month").distinct().orderBy("month").collect()]
    labelled = cells.withColumn("_m", F.date_format("month", "yyyy-MM-dd"))
    names = [m.isoformat() for m in months]
    return (
        labelled.groupBy("store")
        .pivot("_m", names)
        .agg(F.first("mean_index"))
        .select("store", *names)
    )


# Expected-result SQL (DuckDB dialect, over the input tables as views) of the exploration tables.
_OPEN_DATED = f"(SELECT * FROM ({CLEAN_ROWS_SQL}) WHERE open = 1 AND date IS NOT NULL)"

DATASET_OVERVIEW_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT store) AS n_stores, min(date) AS first_date,
       max(date) AS last_date
FROM ({CLEAN_ROWS_SQL})
"""

REVENUE_BY_STORE_TYPE_SQL = f"""
WITH r AS (
  SELECT upper(trim(o.store_type)) AS store_type, sum(c.sales) AS total_revenue,
         count(DISTINCT CASE WHEN c.date IS NOT NULL THEN (c.store, c.date) END) AS n_days
  FROM ({CLEAN_ROWS_SQL}) c JOIN outlets o USING (store)
  WHERE c.open = 1 AND o.store_type IS NOT NULL GROUP BY 1)
SELECT store_type, total_revenue, total_revenue / n_days AS avg_daily_sales,
  CAST(row_number() OVER (ORDER BY total_revenue DESC, store_type) AS INTEGER) AS revenue_rank
FROM r
"""

MONTHLY_REVENUE_TREND_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, sum(sales) AS sales
FROM {_OPEN_DATED} GROUP BY 1, 2
"""

SEASONALITY_PROFILE_SQL = f"""
WITH m AS (
  SELECT CAST(month(date) AS INTEGER) AS month, sum(sales) / count(DISTINCT (store, date)) AS mean_sales
  FROM {_OPEN_DATED} GROUP BY 1)
SELECT month, strftime(make_date(2000, month, 1), '%b') AS month_name, mean_sales,
       avg(mean_sales) OVER () AS overall_mean
FROM m
"""

SEASONAL_PEAK_TROUGH_SQL = f"""
WITH p AS ({SEASONALITY_PROFILE_SQL}),
hi AS (SELECT month FROM p ORDER BY mean_sales DESC, month LIMIT 1),
lo AS (SELECT month FROM p ORDER BY mean_sales ASC, month LIMIT 1)
SELECT hi.month AS peak_month, strftime(make_date(2000, hi.month, 1), '%b') AS peak_name,
       lo.month AS trough_month, strftime(make_date(2000, lo.month, 1), '%b') AS trough_name
FROM hi, lo
"""

PROMO_LIFT_TRIMMED_SQL = f"""
SELECT l.store, l.month, l.promo_lift_pct, upper(trim(o.store_type)) AS store_type
FROM ({PROMO_LIFT_SQL}) l LEFT JOIN outlets o USING (store)
WHERE l.promo_lift_pct BETWEEN -60 AND 250
"""

PROMO_LIFT_SUMMARY_SQL = f"""
SELECT count(*) AS n_rows, median(promo_lift_pct) AS median_lift_pct,
  CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE promo_lift_pct < 0) / count(*) END
    AS negative_share_pct
FROM ({PROMO_LIFT_TRIMMED_SQL})
"""

PROMO_LIFT_BOX_STATS_SQL = f"""
WITH t AS (SELECT * FROM ({PROMO_LIFT_TRIMMED_SQL}) WHERE store_type IS NOT NULL),
q AS (SELECT store_type, count(*) AS n_rows,
        quantile_cont(promo_lift_pct, 0.25) AS q1, quantile_cont(promo_lift_pct, 0.5) AS median,
        quantile_cont(promo_lift_pct, 0.75) AS q3
      FROM t GROUP BY 1),
w AS (SELECT q.store_type,
        min(t.promo_lift_pct) FILTER (WHERE t.promo_lift_pct >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
        max(t.promo_lift_pct) FILTER (WHERE t.promo_lift_pct <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
      FROM q JOIN t USING (store_type) GROUP BY 1),
o AS (SELECT w.store_type,
        count(*) FILTER (WHERE t.promo_lift_pct < w.lower_whisker OR t.promo_lift_pct > w.upper_whisker) AS n_outliers
      FROM w JOIN t USING (store_type) GROUP BY 1)
SELECT store_type, n_rows, q1, median, q3, lower_whisker, upper_whisker, n_outliers,
  CAST(row_number() OVER (ORDER BY median DESC, store_type) AS INTEGER) AS median_rank
FROM q JOIN w USING (store_type) JOIN o USING (store_type)
"""

TIER_BENCHMARK_SQL = f"""
WITH tiers AS ({STORE_TIER_QUANTILE_SQL}),
cc AS (SELECT t.tier, avg(c.sales_per_customer) AS spc, avg(c.total_sales) AS ws
       FROM ({CUSTOMER_CONVERSION_SQL}) c JOIN tiers t USING (store) GROUP BY 1),
wi AS (SELECT t.tier, avg(w.weekly_revenue_index) AS idx
       FROM ({WEEKLY_REVENUE_INDEX_SQL}) w JOIN tiers t USING (store) GROUP BY 1),
names AS (SELECT * FROM (VALUES ('Top Tier', 1), ('Mid Tier', 2), ('Bottom Tier', 3)) v(tier, tier_order))
SELECT names.tier, CAST(names.tier_order AS INTEGER) AS tier_order,
  CASE WHEN cc.tier IS NOT NULL AND wi.tier IS NOT NULL THEN cc.spc ELSE 0.0 END AS avg_sales_per_customer,
  CASE WHEN cc.tier IS NOT NULL AND wi.tier IS NOT NULL THEN cc.ws ELSE 0.0 END AS avg_weekly_sales,
  CASE WHEN cc.tier IS NOT NULL AND wi.tier IS NOT NULL THEN wi.idx ELSE 0.0 END AS avg_revenue_index
FROM names LEFT JOIN cc USING (tier) LEFT JOIN wi USING (tier)
"""

MOM_VOLATILITY_SQL = f"""
WITH m AS (SELECT month, count(*) AS n_stores, avg(mom_growth_pct) AS a, stddev_samp(mom_growth_pct) AS s
           FROM ({MOM_GROWTH_SQL}) GROUP BY 1)
SELECT month, n_stores, a AS avg_growth_pct, s AS std_growth_pct, a - s AS band_low, a + s AS band_high,
       avg(a) OVER () AS overall_avg_pct, max(s) OVER () AS max_std_pct
FROM m
"""

TOP_STORES_BY_INDEX_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_index DESC, store) AS INTEGER) AS index_rank, store, mean_index
FROM (SELECT store, avg(weekly_revenue_index) AS mean_index FROM ({WEEKLY_REVENUE_INDEX_SQL}) GROUP BY 1)
QUALIFY index_rank <= 20
"""

INDEX_HEATMAP_SQL = f"""
WITH c AS (
  SELECT w.store, CAST(date_trunc('month', w.week) AS DATE) AS month, avg(w.weekly_revenue_index) AS mean_index
  FROM ({WEEKLY_REVENUE_INDEX_SQL}) w WHERE w.store IN (SELECT store FROM ({TOP_STORES_BY_INDEX_SQL}))
  GROUP BY 1, 2),
keep AS (SELECT DISTINCT month FROM c ORDER BY month DESC LIMIT 18)
SELECT store, month, mean_index FROM c WHERE month IN (SELECT month FROM keep)
"""
