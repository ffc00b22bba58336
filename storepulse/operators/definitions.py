"""How far two definitions of one KPI lie apart, key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.calendar import month_start
from storepulse.functions.numeric import safe_div
from storepulse.operators import kpi, measures
from storepulse.operators.facts import open_dated

#: Governed KPIs and the other definitions in use.
VARIANTS = {
    "weekly_revenue_index": ["sql", "calendar"],
    "promo_lift": ["sql", "totals"],
    "mom_growth": ["sql", "calendar"],
    "store_tier_quantile": ["ntile"],
}
#: Numbers this near to each other are one value, rounded in two ways.
TOLERANCE = 0.015


def lift_of_totals(clean: DataFrame) -> DataFrame:
    """Promotion lift per store-month from plain totals of promotion and other rows, in percent; NULL if
    either has no rows or the others sold nothing."""
    promo, other = (F.sum(F.when(F.col("promo") == flag, F.col("sales"))) for flag in (1, 0))
    return (
        open_dated(clean)
        .groupBy("store", month_start(F.col("date")).alias("month"))
        .agg((safe_div(promo - other, other) * 100.0).alias("promo_lift_pct"))
    )


def definition_values(clean: DataFrame) -> DataFrame:
    """Every value of every definition: ``kpi``, ``variant`` (NULL: the governed one), ``store``,
    ``period`` (NULL for tiers), and ``value`` or, for tiers, ``name``."""

    def values(table, name, variant, period, column):
        is_tier = name == "store_tier_quantile"
        missing = F.lit(None)
        return table.select(
            F.lit(name).alias("kpi"),
            F.lit(variant).cast("string").alias("variant"),
            "store",
            (F.col(period) if period else missing.cast("date")).alias("period"),
            (missing.cast("double") if is_tier else F.col(column)).alias("value"),
            (F.col(column) if is_tier else missing.cast("string")).alias("name"),
        )

    index, lift, growth, tier = VARIANTS
    tables = [
        values(kpi.weekly_revenue_index(clean), index, None, "week", "weekly_revenue_index"),
        values(kpi.weekly_revenue_index_sql(clean), index, "sql", "week_start", "weekly_revenue_index"),
        values(measures.calendar_revenue_index(clean), index, "calendar", "week", "revenue_index"),
        values(kpi.promo_lift(clean), lift, None, "month", "promo_lift_pct"),
        values(kpi.promo_lift_sql(clean), lift, "sql", "month_start", "promo_lift_pct"),
        values(lift_of_totals(clean), lift, "totals", "month", "promo_lift_pct"),
        values(kpi.mom_growth(clean), growth, None, "month", "mom_growth_pct"),
        values(kpi.mom_growth_sql(clean), growth, "sql", "month_start", "mom_growth_pct"),
        values(measures.mom_growth_calendar(clean), growth, "calendar", "month", "mom_growth_pct"),
        values(kpi.store_tier_quantile(clean), tier, None, None, "tier"),
        values(kpi.store_tier_ntile(clean), tier, "ntile", None, "performance_tier"),
    ]
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out.filter(F.col("value").isNotNull() | F.col("name").isNotNull())


def compare_definitions(values: DataFrame) -> DataFrame:
    """One row for each variant and key that it or the governed KPI has: both values, and ``differs``
    where both exist and are not the same (NULL where one is missing).

    Governed values are repeated for each variant, and all pairs are brought together by one grouping.
    """
    known = F.create_map(
        *[x for name, variants in VARIANTS.items()
          for x in (F.lit(name), F.array(*map(F.lit, variants)))]
    )
    governed = F.col("variant").isNull()
    pairs = values.select(
        "kpi",
        F.explode(F.when(governed, known[F.col("kpi")]).otherwise(F.array("variant"))).alias("pair"),
        "store", "period", governed.alias("governed"), "value", "name",
    ).withColumnRenamed("pair", "variant")

    def of(side, column):
        return F.max(F.when(side, F.col(column)))

    is_governed = F.col("governed")
    compared = pairs.groupBy("kpi", "variant", "store", "period").agg(
        of(is_governed, "value").alias("governed_value"),
        of(~is_governed, "value").alias("variant_value"),
        of(is_governed, "name").alias("governed_name"),
        of(~is_governed, "name").alias("variant_name"),
    )
    far = F.abs(F.col("governed_value") - F.col("variant_value")) > TOLERANCE
    return compared.withColumn(
        "differs", F.coalesce(far, F.col("governed_name") != F.col("variant_name"))
    )


def definition_summary(compared: DataFrame) -> DataFrame:
    """One row for each variant, also without any key: keys by where a value exists, keys that differ,
    and the mean distance of those."""
    governed = F.coalesce("governed_name", F.col("governed_value").cast("string")).isNotNull()
    variant = F.coalesce("variant_name", F.col("variant_value").cast("string")).isNotNull()
    distance = F.abs(F.col("governed_value") - F.col("variant_value"))
    counts = compared.groupBy("kpi", "variant").agg(
        F.count_if(governed & variant).alias("n_both"),
        F.count_if(governed & ~variant).alias("n_governed_only"),
        F.count_if(~governed & variant).alias("n_variant_only"),
        F.count_if("differs").alias("n_differ"),
        F.avg(F.when(F.col("differs"), distance)).alias("mean_abs_diff"),
    )
    rows = [(name, variant) for name, variants in VARIANTS.items() for variant in variants]
    listed = compared.sparkSession.createDataFrame(rows, "kpi string, variant string")
    numbers = ["n_both", "n_governed_only", "n_variant_only", "n_differ"]
    return listed.join(counts, ["kpi", "variant"], "left").select(
        "kpi", "variant", *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers], "mean_abs_diff"
    )
