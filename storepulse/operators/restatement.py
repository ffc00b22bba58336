"""Published monthly KPIs against what the feed says today.

A month is published when it closes, some days into the next one, from the records received by then.
Late and corrected records change it afterwards. Months and closes are numbered by ``month_index``:
close n is the one of month n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.calendar import month_index
from storepulse.operators import kpi
from storepulse.operators.facts import LATEST_RECORDS_SQL, clean_rule

#: A month closes at the start of this day of the next month, UTC.
CLOSE_DAY = 8
#: Published and current values at least this far apart count as restated.
TOLERANCE = 0.005


def first_close(received: Column, close_day: int = CLOSE_DAY) -> Column:
    """Number of the first close that a record received at this time is part of."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(received) / 86400).cast("int"))
    return month_index(F.date_sub(day, close_day - 1))


def record_versions(store_days: DataFrame, close_day: int = CLOSE_DAY) -> DataFrame:
    """Open sales by store, date and promotion flag, for each span of closes in which they stood.

    ``known_from`` is the first close that has the records and ``known_until`` the first that has newer
    ones instead (NULL: none does). A record replaced by one that fails the clean rule has an end, but no
    successor. Records without a time of arrival are in no close (``known_from`` NULL); they count today
    if nothing else is known of their day.
    """
    newer = Window.partitionBy("store", "date", "batch").orderBy("loaded_at", "load_id")
    close = first_close(F.col("loaded_at"), close_day)
    versions = (
        store_days.filter(F.col("date").isNotNull())
        .select("store", "date", "batch", "sales", "customers", "open", "promo", "loaded_at", "load_id")
        # a record may arrive before its month begins, but the month has no earlier close than its own
        .withColumn("known_from", F.greatest(close, F.when(close.isNotNull(), month_index(F.col("date")))))
        .withColumn("known_until", F.lead("known_from").over(newer))
        .withColumn("current", F.lead(F.lit(True)).over(newer).isNull())
    )
    stood = F.col("current") | (F.col("known_from") < F.col("known_until"))
    return (
        versions.filter(stood & clean_rule() & (F.col("open") == 1))
        .groupBy("store", "date", "promo", "open", "known_from", "known_until", "current")
        .agg(F.sum("sales").alias("sales"))
    )


def months_as_known(versions: DataFrame, last_close: int | None) -> DataFrame:
    """Sales of each store-month as known at its own close and at later ones, up to ``last_close``:
    ``store``, ``month``, ``close`` and ``sales``.

    Later closes need a month only as the one before theirs. So it is followed no further than to the
    next month with sales that were known at its close and never replaced, mostly the next one.
    """
    spans = versions.groupBy(
        "store", F.trunc("date", "month").alias("month"), "known_from", "known_until"
    ).agg(F.sum("sales").alias("sales"))
    number = month_index(F.col("month"))
    lasting = F.when((F.col("known_from") == number) & F.col("known_until").isNull(), number)
    later = Window.partitionBy("store").orderBy("number").rangeBetween(1, Window.unboundedFollowing)
    end = F.least(F.col("known_until") - 1, F.col("hidden_after"), F.lit(last_close).cast("int"))
    return (
        spans.filter(F.col("known_from") <= F.lit(last_close).cast("int"))
        .withColumns({"number": number, "lasting": lasting})
        .withColumn("hidden_after", F.min("lasting").over(later))
        .filter(F.col("known_from") <= end)
        .select("store", "month", F.explode(F.sequence("known_from", end)).alias("close"), "sales")
        .groupBy("store", "month", "close")
        .agg(F.sum("sales").alias("sales"))
    )


def published_growth(known: DataFrame) -> DataFrame:
    """Growth of each month at its own close, against the month before it as known then; rules as for
    ``kpi.growth_of_months``."""
    # A store at one close is a series of its own, and only its last month is published there.
    series = F.struct("store", "close")
    growth = kpi.growth_of_months(known.select(series.alias("store"), "month", "sales"))
    return growth.filter(F.col("store.close") == month_index(F.col("month"))).select(
        "store.store", "month", "mom_growth_pct"
    )


def kpi_restatement(versions: DataFrame, last_close: int | None) -> DataFrame:
    """``published_value`` and ``current_value`` of sales, promotion lift and growth, for each store and
    month closed by ``last_close`` (NULL: none) where either exists, and whether they differ."""
    own_close = month_index(F.col("date"))
    replaced_later = F.col("known_until").isNull() | (F.col("known_until") > own_close)
    published = versions.filter((F.col("known_from") == own_close) & replaced_later)
    current = versions.filter("current")
    known = months_as_known(versions, last_close)
    tables = [
        (known.filter(F.col("close") == month_index(F.col("month"))), "sales", "sales", True),
        (kpi.monthly_sales(current), "sales", "sales", False),
        (kpi.promo_lift(published), "promo_lift", "promo_lift_pct", True),
        (kpi.promo_lift(current), "promo_lift", "promo_lift_pct", False),
        (published_growth(known), "mom_growth", "mom_growth_pct", True),
        (kpi.mom_growth(current), "mom_growth", "mom_growth_pct", False),
    ]
    values = None
    for table, name, column, is_published in tables:
        part = table.select(
            F.lit(name).alias("kpi"), "store", "month", F.col(column).alias("value"),
            F.lit(is_published).alias("published"),
        )
        values = part if values is None else values.unionByName(part)
    both = (
        values.filter(month_index(F.col("month")) <= F.lit(last_close).cast("int"))
        .groupBy("kpi", "store", "month")
        .agg(
            F.max(F.when(F.col("published"), F.col("value"))).alias("published_value"),
            F.max(F.when(~F.col("published"), F.col("value"))).alias("current_value"),
        )
    )
    apart = F.abs(F.col("published_value") - F.col("current_value")) >= TOLERANCE
    return both.withColumn("restated", F.coalesce(apart, F.lit(True)))


# Expected result in DuckDB's dialect: the whole feed is looked at anew for every close. View NULL is today.
KPI_RESTATEMENT_SQL = f"""
WITH closes AS (
  SELECT month, month + INTERVAL 1 MONTH + INTERVAL {CLOSE_DAY - 1} DAY AS closed_at
  FROM (SELECT DISTINCT date_trunc('month', date) AS month FROM store_days WHERE date IS NOT NULL)
  WHERE closed_at <= (SELECT max(loaded_at)::TIMESTAMP FROM store_days)),
seen AS (
  SELECT c.month AS view, s.*, row_number() OVER (
    PARTITION BY c.month, store, date, batch ORDER BY loaded_at DESC, load_id DESC) AS rn
  FROM closes c JOIN store_days s ON s.loaded_at::TIMESTAMP < c.closed_at AND s.date IS NOT NULL
  UNION ALL BY NAME
  SELECT NULL AS view, *, 1 AS rn FROM ({LATEST_RECORDS_SQL})),
fit AS (
  SELECT view, store, date, date_trunc('month', date) AS month, promo, sales FROM seen
  WHERE rn = 1 AND open = 1 AND sales >= 0 AND NOT isnan(sales) AND customers IS NOT NULL),
months AS (
  SELECT view, store, month, sum(sales) AS sales,
    lag(sum(sales)) OVER (PARTITION BY view, store ORDER BY month) AS before,
    sum(sales) FILTER (promo = 1) / count(DISTINCT date) FILTER (promo = 1) AS with_promo,
    sum(sales) FILTER (promo = 0) / count(DISTINCT date) FILTER (promo = 0) AS without
  FROM fit GROUP BY view, store, month),
vals AS (
  SELECT 'sales' AS kpi, view, store, month, sales AS value FROM months
  UNION ALL SELECT 'promo_lift', view, store, month,
    round_even((with_promo - without) / without * 100 * 100, 0) / 100 + 0.0 FROM months WHERE without <> 0
  UNION ALL SELECT 'mom_growth', view, store, month,
    round_even((sales - before) / before * 100 * 100, 0) / 100 + 0.0 FROM months WHERE before <> 0),
pairs AS (
  SELECT kpi, store, month::DATE AS month, max(value) FILTER (view IS NOT NULL) AS published_value,
    max(value) FILTER (view IS NULL) AS current_value
  FROM vals WHERE value IS NOT NULL AND month IN (SELECT month FROM closes) AND (view IS NULL OR view = month)
  GROUP BY ALL)
SELECT *, coalesce(abs(published_value - current_value) >= {TOLERANCE}, true) AS restated FROM pairs
"""
