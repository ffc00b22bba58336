"""Governed store KPIs from small sums, so that new records don't call for all old ones again.

The sums of a store and month, cut at week ends, say all that the KPIs need to know of its records. A
week across two months is the sum of its two parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.calendar import month_start, week_start
from storepulse.functions.numeric import safe_div
from storepulse.operators import kpi
from storepulse.operators.facts import open_dated

SUMS_SCHEMA = (
    "store long, month date, week date, sales double, buyer_sales double, buyers long, "
    "promo_sales double, promo_days long, other_sales double, other_days long"
)


def week_parts(clean: DataFrame) -> DataFrame:
    """Sums of open clean rows for each store, month and week: all sales; sales and customers of rows
    with customers; sales and days with and without promotion."""
    buyers = F.col("customers") > 0
    days = (
        open_dated(clean)
        .groupBy("store", "date", "promo")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum(F.when(buyers, F.col("sales"))).alias("buyer_sales"),
            F.sum(F.when(buyers, F.col("customers"))).alias("buyers"),
        )
    )
    promo, other = F.col("promo") == 1, F.col("promo") == 0
    return days.groupBy(
        "store", month_start(F.col("date")).alias("month"), week_start(F.col("date")).alias("week")
    ).agg(
        F.sum("sales").alias("sales"),
        F.sum("buyer_sales").alias("buyer_sales"),
        F.sum("buyers").alias("buyers"),
        F.sum(F.when(promo, F.col("sales"))).alias("promo_sales"),
        F.count_if(promo).alias("promo_days"),
        F.sum(F.when(other, F.col("sales"))).alias("other_sales"),
        F.count_if(other).alias("other_days"),
    )


def store_kpis(parts: DataFrame) -> DataFrame:
    """``kpi``, ``store``, ``period`` and ``value``: weekly revenue index and sales per customer by week,
    promotion lift and growth by month, each as the KPI of that name. ``parts`` must hold the whole
    history of its stores, since values look back."""
    weeks = parts.groupBy("store", "week").agg(
        F.sum("sales").alias("sales"),
        F.sum("buyer_sales").alias("total_sales"),
        F.sum("buyers").alias("total_customers"),
    )
    months = parts.groupBy("store", "month").agg(
        F.sum("sales").alias("sales"),
        safe_div(F.sum("promo_sales"), F.sum("promo_days")).alias("sales_promo"),
        safe_div(F.sum("other_sales"), F.sum("other_days")).alias("sales_no_promo"),
    )
    values = [
        (kpi.index_of_weeks(weeks), "week", "weekly_revenue_index", "weekly_revenue_index"),
        (
            kpi.conversion_of_weeks(weeks.filter(F.col("total_customers").isNotNull())),
            "week", "customer_conversion", "sales_per_customer",
        ),
        (kpi.lift_of_means(months), "month", "promo_lift", "promo_lift_pct"),
        (kpi.growth_of_months(months), "month", "mom_growth", "mom_growth_pct"),
    ]
    tables = [
        table.select(F.lit(name).alias("kpi"), "store", F.col(period).alias("period"), F.col(value).alias("value"))
        for table, period, name, value in values
    ]
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out
