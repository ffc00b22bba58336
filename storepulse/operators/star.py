"""Star schema: store, date and promo dimensions, the sliceable sales fact, and the year by
store-type slice with subtotals.

Dimension joins are plain equi-joins; with adaptive execution Spark turns them into broadcast
joins when the measured dimension is under the broadcast threshold and keeps a shuffle join
otherwise, so a store master that grows with the data never overflows executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.calendar import day_of_week, iso_week, month_name, week_start
from storepulse.operators.facts import CLEAN_ROWS_SQL, row_count, store_types, with_periods
from storepulse.operators.kpi import STORE_TIER_QUANTILE_SQL

PROMO_LABELS = {0: "No Promo", 1: "Promo"}


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL (a NULL store type is its own group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[
        c for c in right.columns if c not in keys
    ])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def dim_store(outlets: DataFrame, tiers: DataFrame) -> DataFrame:
    """One row per master store: codes trimmed and lower-cased, attributes as stored, and the
    quantile tier (NULL for stores without open clean sales)."""
    return outlets.select(
        "store",
        F.lower(F.trim(F.col("store_type"))).alias("store_type"),
        F.lower(F.trim(F.col("assortment"))).alias("assortment"),
        "competition_distance",
        "region",
        "opened_on",
    ).join(tiers.select("store", "tier"), "store", "left")


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last dated clean row, gaps filled. The
    day span is the only thing generated, so its size is bounded by the calendar, not the data."""
    span = clean.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).filter(
        F.col("lo").isNotNull()
    )
    d = F.col("date")
    return span.select(F.explode(F.sequence("lo", "hi")).alias("date")).select(
        "date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(F.month(d)).alias("month_name"),
        week_start(d).alias("week"),
        iso_week(d).alias("week_num"),
        day_of_week(d).alias("day_of_week"),
        (day_of_week(d) >= 5).alias("is_weekend"),
    )


def promo_label(flag: Column) -> Column:
    return F.when(flag == 0, F.lit(PROMO_LABELS[0])).when(flag == 1, F.lit(PROMO_LABELS[1]))


def dim_promo(clean: DataFrame) -> DataFrame:
    """The distinct non-NULL promo flags of the clean rows with their labels."""
    return (
        clean.filter(F.col("promo").isNotNull())
        .select("promo")
        .distinct()
        .select("promo", promo_label(F.col("promo")).alias("promo_label"))
    )


def sales_fact(clean: DataFrame, outlets: DataFrame) -> DataFrame:
    """Dated clean rows (or their store-day summary) with week, month and year and the store
    type as the store dimension cleans it (trimmed, lower-cased)."""
    return with_periods(clean.filter(F.col("date").isNotNull())).join(
        store_types(outlets, case="lower"), "store", "left"
    )


def star_slice(fact: DataFrame) -> DataFrame:
    """Open sales, customers and open-row counts per (year, store type), per year and overall.

    ``rollup`` computes the three levels in one aggregation; ``grouping_id`` tells a subtotal
    row from a group whose store type is NULL.
    """
    is_open = F.col("open") == 1
    agg = fact.rollup("year", "store_type").agg(
        F.grouping_id().alias("_gid"),
        F.coalesce(F.sum(F.when(is_open, F.col("sales"))), F.lit(0.0)).alias("sales"),
        F.coalesce(F.sum(F.when(is_open, F.col("customers"))), F.lit(0)).cast("bigint").alias(
            "customers"
        ),
        row_count(fact, is_open).cast("bigint").alias("open_days"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("year_type"))
        .when(F.col("_gid") == 1, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    return agg.select(
        level.alias("level"), "year", "store_type", "sales", "customers", "open_days"
    )


def slice_label(fact: DataFrame) -> DataFrame:
    """Report title per slice: its single year or 'All Years', then ' | ', then its single store
    type or 'All Types'. Year-type slices with a NULL type get no label.

    The smallest and largest of texts are found by sorting, so only the distinct pairs of year and
    type get there, not every row."""
    agg = fact.select("year", "store_type").distinct().rollup("year", "store_type").agg(
        F.grouping_id().alias("_gid"),
        F.min("year").alias("_y_lo"),
        F.max("year").alias("_y_hi"),
        F.min("store_type").alias("_t_lo"),
        F.max("store_type").alias("_t_hi"),
        F.count_if(F.col("store_type").isNull()).alias("_t_null"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("year_type"))
        .when(F.col("_gid") == 1, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    year_part = F.when(F.col("_y_lo") == F.col("_y_hi"), F.col("_y_lo").cast("string")).otherwise(
        F.lit("All Years")
    )
    type_part = F.when(
        (F.col("_t_lo") == F.col("_t_hi")) & (F.col("_t_null") == 0), F.col("_t_lo")
    ).otherwise(F.lit("All Types"))
    return (
        agg.filter(~((F.col("_gid") == 0) & F.col("store_type").isNull()))
        .select(
            level.alias("level"),
            "year",
            "store_type",
            F.concat(year_part, F.lit(" | "), type_part).alias("label"),
        )
    )


# Expected-result SQL (DuckDB dialect, over the input tables as views) of the star schema.
# The sales fact: dated clean rows with periods and the cleaned store type.
SALES_FACT_SQL = f"""
SELECT c.store, c.date, c.sales, c.customers, c.open, c.promo,
  CAST(year(c.date) AS INTEGER) AS year, CAST(date_trunc('month', c.date) AS DATE) AS month,
  CAST(date_trunc('week', c.date) AS DATE) AS week, lower(trim(o.store_type)) AS store_type
FROM ({CLEAN_ROWS_SQL}) c LEFT JOIN outlets o ON c.store = o.store
WHERE c.date IS NOT NULL
"""

DIM_STORE_SQL = f"""
SELECT o.store, lower(trim(o.store_type)) AS store_type, lower(trim(o.assortment)) AS assortment,
  o.competition_distance, o.region, o.opened_on, t.tier
FROM outlets o LEFT JOIN ({STORE_TIER_QUANTILE_SQL}) t ON o.store = t.store
"""

DIM_DATE_SQL = f"""
WITH s AS (SELECT min(date) AS lo, max(date) AS hi FROM ({CLEAN_ROWS_SQL})),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM s WHERE lo IS NOT NULL)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
  CAST(month(date) AS INTEGER) AS month, strftime(date, '%b') AS month_name,
  CAST(date_trunc('week', date) AS DATE) AS week, CAST(weekofyear(date) AS INTEGER) AS week_num,
  CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, isodow(date) >= 6 AS is_weekend
FROM d
"""

DIM_PROMO_SQL = f"""
SELECT DISTINCT promo, CASE promo WHEN 0 THEN 'No Promo' WHEN 1 THEN 'Promo' END AS promo_label
FROM ({CLEAN_ROWS_SQL}) WHERE promo IS NOT NULL
"""

_SLICE_MEASURES = """
coalesce(sum(sales) FILTER (WHERE open = 1), 0) AS sales,
CAST(coalesce(sum(customers) FILTER (WHERE open = 1), 0) AS BIGINT) AS customers,
count(*) FILTER (WHERE open = 1) AS open_days
"""

STAR_SLICE_SQL = f"""
WITH f AS ({SALES_FACT_SQL})
SELECT 'year_type' AS level, year, store_type, {_SLICE_MEASURES} FROM f GROUP BY year, store_type
UNION ALL
SELECT 'year', year, NULL, {_SLICE_MEASURES} FROM f GROUP BY year
UNION ALL
SELECT 'all', NULL, NULL, {_SLICE_MEASURES} FROM f
"""

_LABEL_PARTS = """
CASE WHEN min(year) = max(year) THEN CAST(min(year) AS VARCHAR) ELSE 'All Years' END || ' | ' ||
CASE WHEN min(store_type) = max(store_type) AND count(*) FILTER (WHERE store_type IS NULL) = 0
     THEN min(store_type) ELSE 'All Types' END AS label
"""

SLICE_LABEL_SQL = f"""
WITH f AS ({SALES_FACT_SQL})
SELECT 'year_type' AS level, year, store_type, {_LABEL_PARTS}
FROM f WHERE store_type IS NOT NULL GROUP BY year, store_type
UNION ALL
SELECT 'year', year, NULL, {_LABEL_PARTS} FROM f GROUP BY year
UNION ALL
SELECT 'all', NULL, NULL, {_LABEL_PARTS} FROM f
"""
