"""Measures under the dashboard's slicers: year, month, store type, tier and promotion."""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.calendar import month_index, month_start, week_start
from storepulse.functions.numeric import safe_div
from storepulse.operators.facts import CLEAN_ROWS_SQL
from storepulse.operators.kpi import store_tier_quantile
from storepulse.operators.star import DIM_STORE_SQL, dim_store

SLICERS = ["year", "month", "store_type", "tier", "promo"]


def store_week_sums(clean: DataFrame) -> DataFrame:
    """Clean rows by store, month, week and promotion flag: sales, customers and number of open rows.
    Rows without a date keep NULL periods. All measures of this module start from these sums."""
    is_open = F.col("open") == 1
    return clean.groupBy(
        "store",
        month_start(F.col("date")).alias("month_start"),
        week_start(F.col("date")).alias("week"),
        "promo",
    ).agg(
        F.sum(F.when(is_open, F.col("sales"))).alias("sales"),
        F.sum(F.when(is_open, F.col("customers"))).alias("customers"),
        F.count_if(is_open).alias("open_rows"),
    )


def store_slicers(sums: DataFrame, outlets: DataFrame) -> DataFrame:
    """``store``, ``store_type`` and ``tier`` of the store dimension."""
    open_sales = sums.filter(F.col("open_rows") > 0).withColumn("open", F.lit(1))
    tiers = store_tier_quantile(open_sales)
    return dim_store(outlets, tiers).select("store", "store_type", "tier")


def _in_use(flags: dict[str, Column]) -> Column:
    return F.concat_ws(",", *[F.when(flags[name], F.lit(name)) for name in SLICERS])


def slicer_cube(sums: DataFrame, stores: DataFrame) -> DataFrame:
    """Foundation measures for every subset of the slicers and every combination of their values.

    ``slicers`` names those in use; the others' columns are NULL. NULL is also a value of its own: a
    store without a type, say. Sales, customers and weeks are taken from one row for each combination
    and week, so their cube is small whatever the number of stores. Stores can't be counted that way.
    But a store has one type and tier, so distinct stores are found for the eight subsets of the other
    three slicers only, and then added up over types and tiers.
    """
    rows = (
        sums.filter(F.col("week").isNotNull())
        .withColumns({"year": F.year("month_start"), "month": F.month("month_start")})
        .join(stores, "store", "left")
    )
    weeks = rows.groupBy(*SLICERS, "week").agg(
        F.sum("sales").alias("sales"),
        F.sum("customers").alias("customers"),
        F.sum("open_rows").alias("open_rows"),
    )
    totals = weeks.cube(*SLICERS).agg(
        _in_use({name: F.grouping(name) == 0 for name in SLICERS}).alias("slicers"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("total_customers"),
        F.sum("open_rows").alias("open_days"),
        F.count_distinct("week").alias("n_weeks"),
    )
    own, varying = ["store_type", "tier"], ["year", "month", "promo"]

    def subsets(names: list[str]) -> list[list[str]]:
        picks = product([True, False], repeat=len(names))
        return [[name for name, picked in zip(names, pick) if picked] for pick in picks]

    flags = [f"by_{name}" for name in varying]
    present = rows.select("store", *own, *varying).distinct()
    found = present.groupingSets(
        [["store", *own, *subset] for subset in subsets(varying)], "store", *own, *varying
    ).agg(*[(F.grouping(name) == 0).alias(flag) for name, flag in zip(varying, flags)])
    counts = found.groupBy(*flags, *varying, *own).agg(F.count(F.lit(1)).alias("n"))
    used = {name: F.col(flag) for name, flag in zip(varying, flags)}
    used |= {name: F.grouping(name) == 0 for name in own}
    n_stores = counts.groupingSets(
        [[*flags, *varying, *subset] for subset in subsets(own)], *flags, *varying, *own
    ).agg(_in_use(used).alias("slicers"), F.sum("n").alias("n_stores"))
    keys, measured = ["slicers", *SLICERS], ["total_sales", "total_customers", "open_days", "n_weeks"]
    # Both tables have one row for each slice. Grouping them together matches NULL values too.
    slices = (
        totals.unionByName(n_stores.select(*keys, "n_stores"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*[F.max(name).alias(name) for name in [*measured, "n_stores"]])
    )
    return slices.select(
        *keys,
        *measured[:3],
        F.coalesce(safe_div(F.col("total_sales"), F.col("n_weeks")), F.lit(0.0)).alias(
            "avg_weekly_sales"
        ),
        safe_div(F.col("total_sales"), F.col("n_stores")).alias("sales_per_store"),
        safe_div(F.col("total_sales"), F.col("total_customers")).alias("sales_per_customer"),
    )


def needed_dates(where: dict) -> Column:
    """Dates that the measures of ``sliced_store_months`` can look at: from the first day of the year
    before a chosen year to the end of the chosen year or month. Written as plain comparisons, so that
    the scan skips all others."""
    year, month = where.get("year"), where.get("month")
    date = F.col("date")
    if year is None:
        return date.isNotNull()
    first, last = F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(month or 12), F.lit(1))
    this_year = (date >= first) & (date <= F.last_day(last))
    year_before = (date >= F.add_months(first, -12)) & (date < first)
    if month is None:
        return this_year | year_before
    same_month = (date >= F.add_months(last, -12)) & (date <= F.last_day(F.add_months(last, -12)))
    month_before = (date >= F.add_months(last, -1)) & (date < last)
    return this_year | same_month | month_before


def _chosen(where: dict) -> dict:
    unknown = set(where) - set(SLICERS)
    if unknown:
        raise ValueError(f"unknown slicers {sorted(unknown)}; use {SLICERS}")
    return {name: value for name, value in where.items() if value is not None}


def _matches(where: dict, *names: str) -> Column:
    chosen = [F.col(name) == where[name] for name in names if name in where]
    return F.coalesce(reduce(and_, chosen, F.lit(True)), F.lit(False))


def store_month_sums(clean: DataFrame, where: dict) -> DataFrame:
    """Open sales by store and month as ``sliced_store_months`` needs them, read from the dates that its
    measures look at."""
    where = _chosen(where)
    promo = _matches(where, "promo")
    return (
        store_week_sums(clean.filter(needed_dates(where)))
        .groupBy("store", F.col("month_start").alias("start"))
        .agg(
            F.bool_or(promo).alias("has_rows"),
            F.sum(F.when(promo, F.col("sales"))).alias("sales"),
            F.sum(F.when(F.col("promo") == 1, F.col("sales"))).alias("sales_promo"),
            F.sum(F.when(F.col("promo") == 0, F.col("sales"))).alias("sales_no_promo"),
        )
    )


def sliced_store_months(sums: DataFrame, stores: DataFrame, where: dict) -> DataFrame:
    """Sales of every store and month that match the slicers in ``where`` (names of ``SLICERS``, one value
    each), beside comparisons that see past some of them. ``sums`` are the ``store_month_sums`` of the same
    slicers; they are read several times, so a caller had better checkpoint them.

    Earlier periods ignore year and month, the promotion split ignores promo, company sales ignore
    store type and tier, and the tier's mean ignores the store type. Each obeys all other slicers. A store
    without open rows in a month has sales of 0 there; any other measure without open rows is NULL.
    """
    where = _chosen(where)
    months = sums.withColumns({"year": F.year("start"), "month": F.month("start")}).join(
        stores, "store", "left"
    )
    company = months.groupBy("start").agg(F.sum("sales").alias("company_sales"))
    tiers = months.filter(F.col("tier").isNotNull()).groupBy("start", "tier").agg(
        F.avg("sales").alias("tier_avg_sales")
    )
    by_month = Window.partitionBy("store").orderBy(month_index(F.col("start")))
    to_date = Window.partitionBy("store", "year").orderBy("month")
    history = months.filter(_matches(where, "store_type", "tier")).withColumns(
        {
            "sales_prior_month": F.sum("sales").over(by_month.rangeBetween(-1, -1)),
            "sales_prior_year": F.sum("sales").over(by_month.rangeBetween(-12, -12)),
            "sales_ytd": F.sum("sales").over(to_date),
        }
    )
    return (
        history.filter(F.col("has_rows") & _matches(where, "year", "month"))
        .join(company, "start")
        .join(tiers, ["start", "tier"], "left")
        .select(
            "store",
            F.col("start").alias("month"),
            F.coalesce("sales", F.lit(0.0)).alias("sales"),
            "sales_prior_month",
            "sales_prior_year",
            "sales_ytd",
            "sales_promo",
            "sales_no_promo",
            "company_sales",
            "tier_avg_sales",
        )
    )


# Expected result (DuckDB dialect, over the input tables as views) of the cube.
SLICER_CUBE_SQL = f"""
WITH f AS (
  SELECT c.store, CAST(year(c.date) AS INTEGER) AS year, CAST(month(c.date) AS INTEGER) AS month,
    date_trunc('week', c.date) AS week, s.store_type, s.tier, c.promo,
    CASE WHEN c.open = 1 THEN c.sales END AS sales,
    CASE WHEN c.open = 1 THEN c.customers END AS customers, c.open
  FROM ({CLEAN_ROWS_SQL}) c LEFT JOIN ({DIM_STORE_SQL}) s ON c.store = s.store
  WHERE c.date IS NOT NULL)
SELECT concat_ws(',', {', '.join(f"CASE WHEN grouping({s}) = 0 THEN '{s}' END" for s in SLICERS)})
    AS slicers, {', '.join(SLICERS)},
  coalesce(sum(sales), 0) AS total_sales, CAST(coalesce(sum(customers), 0) AS BIGINT) AS total_customers,
  count(*) FILTER (WHERE open = 1) AS open_days,
  coalesce(sum(sales), 0) / count(DISTINCT week) AS avg_weekly_sales,
  coalesce(sum(sales), 0) / count(DISTINCT store) AS sales_per_store,
  CASE WHEN sum(customers) > 0 THEN coalesce(sum(sales), 0) / sum(customers) END AS sales_per_customer
FROM f GROUP BY CUBE ({', '.join(SLICERS)})
"""
