"""Distributed exact ranks, terciles and quantiles.

A window ordered over a whole table, or over one huge group, runs in a single task, and an
exact percentile aggregate buffers every value of its group in one task. Both break when one
group (all stores, or all store-months of one store type) grows with the data. Here the rows
are range-partitioned on (group keys, order keys), so each partition holds a contiguous slice
of the order and a large group is spread over many partitions. The rank of a row is its
position inside its partition plus the number of rows of its group in earlier partitions;
those per-partition counts form a table of at most (partitions x groups) rows, which is
broadcast. Quantiles then pick the one or two rows at the needed positions with a partially
aggregated conditional max, so no task ever holds a whole group.

The range-partitioned rows are checkpointed so that the partition id of every row is fixed
data, identical for the count and for the position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import checkpointed


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _join_on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Equi-join where NULL group keys match each other."""
    renamed = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = term if cond is None else cond & term
    return left.join(F.broadcast(renamed), cond, "inner").drop(*[f"_k_{k}" for k in keys])


def with_rank(
    df: DataFrame, order: list[Column], by: list[str] | None = None, num_partitions=None
) -> DataFrame:
    """Adds ``_rank`` (1-based position in ``order`` within the ``by`` group, every row a
    distinct position) and ``_group_n`` (rows in the group). ``order`` should break all ties
    for a repeatable result."""
    by = list(by or [])
    parts = _partitions(df, num_partitions)
    staged = (
        df.repartitionByRange(parts, *[F.col(b) for b in by], *order)
        .withColumn("_pid", F.spark_partition_id())
    )
    staged = checkpointed(staged)
    counts = staged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_cnt"))
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))
    before = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        *by,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(group).alias("_group_n"),
    )
    local = F.row_number().over(Window.partitionBy("_pid", *by).orderBy(*order))
    ranked = _join_on(staged.withColumn("_local", local), offsets, ["_pid", *by])
    return ranked.withColumn("_rank", F.col("_offset") + F.col("_local")).drop(
        "_pid", "_local", "_offset"
    )


def ntile_of_rank(rank: Column, n: Column, k: int) -> Column:
    """The NTILE(k) group (1..k) of a 1-based rank among n rows: groups of consecutive rows
    whose sizes differ by at most one, the earlier groups taking the extra rows."""
    q = F.floor(n / k)
    rem = n - q * k
    big = rem * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((rank - 1 - big) / q) + 1
    ).cast("int")


def exact_quantiles(
    df: DataFrame, value: str, quantiles: dict[str, float], by: list[str] | None = None
) -> DataFrame:
    """Per group, the exact quantiles of ``value`` with linear interpolation between the
    sorted values at position (n - 1) * q, plus ``n_rows``. NULL values are ignored."""
    by = list(by or [])
    ranked = with_rank(df.filter(F.col(value).isNotNull()), [F.col(value)], by)
    picks = []
    for name, q in quantiles.items():
        pos = (F.col("_group_n") - 1) * F.lit(float(q))
        lo, hi = F.floor(pos) + 1, F.ceil(pos) + 1
        picks += [
            F.max(F.when(F.col("_rank") == lo, F.col(value))).alias(f"_lo_{name}"),
            F.max(F.when(F.col("_rank") == hi, F.col(value))).alias(f"_hi_{name}"),
            F.max((pos - F.floor(pos))).alias(f"_fr_{name}"),
        ]
    agg = ranked.groupBy(*by).agg(F.max("_group_n").alias("n_rows"), *picks)
    out = [
        (
            F.col(f"_lo_{name}")
            + F.col(f"_fr_{name}") * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))
        ).alias(name)
        for name in quantiles
    ]
    return agg.select(*by, "n_rows", *out)
