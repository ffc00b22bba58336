"""Mix the sources of a corpus to target weights by entropy balancing.

Each source is to give a set number of words. Of all rates of copies that give it, the ones chosen stay
closest to one copy for every document (in relative entropy). They are exp(tilt * size), one tilt for
each source, which Newton's method finds; no rate exceeds the allowed number of copies. The rates then
become whole copies, so that each source's total stays within a few words of its target where its
documents allow it.

All steps but the first and last work on the number of documents for each source and size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.llm.text import stored, words
from storepulse.operators.ranking import with_rank
from storepulse.operators.star import join_null_safe

#: A tilt is found once its source's words are this near to the target, as a share of it.
TILT_ERROR = 1e-4
#: Whole copies are changed until each source is this near to its target, if it can be.
COPY_ERROR = 1e-4
#: Newton steps at most. The whole copies make up for what a tilt still lacks.
MOST_STEPS = 40


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """``source``, ``source_size`` and ``target``: words to take from each source.

    Sources in the order of their code points, NULL last, weigh ``weights`` in turn and share the words of
    all. None gives more than ``most_copies`` times its words; what it can't give, the others share.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    order = [F.col("source").isNull(), F.col("source")]
    turn = F.pmod(F.col("_rank") - 1, F.lit(len(weights))).cast("int")
    weight = F.get(F.array(*map(F.lit, weights)), turn).cast("double")
    sources = stored(
        with_rank(totals, order).select("source", "source_size", weight.alias("weight")),
        "source-weights",
    )
    most = F.col("source_size") * most_copies
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    # Words for each unit of weight. It grows whenever another source gives all it can.
    level, previous = 0.0, None
    while level != previous:
        full = most < F.col("weight") * level
        given, free = sources.agg(
            F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        previous, level = level, (total - (given or 0)) / free if free else level
    target = F.least(most.cast("double"), F.col("weight") * level)
    return sources.select("source", "source_size", target.alias("target"))


def copy_rates(sizes: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """``sizes`` with ``target``, ``source_size`` and ``rate``, the copies of each document."""
    # Sizes are measured against the source's mean (by words), which keeps tilts near 1.
    spread = sizes.groupBy("source").agg(
        (F.sum(F.col("size") * F.col("size") * F.col("n").cast("double"))).alias("_squares")
    )
    unit = F.greatest(F.col("_squares") / F.greatest("source_size", F.lit(1)), F.lit(1.0))
    share = F.greatest(F.col("target") / F.greatest("source_size", F.lit(1)), F.lit(1e-9))
    # A source that gives all it can takes the most copies of everything.
    start = F.when(F.col("target") < F.col("source_size") * most_copies, F.log(share))
    tilts = join_null_safe(targets, spread, ["source"], "inner").select(
        "source", "source_size", "target", unit.alias("unit"),
        F.coalesce(start, F.lit(math.inf)).alias("tilt"),
        F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high"),
        start.isNull().alias("found"),
    )
    tilts = stored(tilts, "source-tilts")
    exponent = F.col("tilt") * F.col("size") / F.col("unit")
    capped = exponent >= math.log(most_copies)
    rate = F.when(F.col("size") == 0, 1.0).when(capped, float(most_copies)).otherwise(F.exp(exponent))
    for _ in range(MOST_STEPS):
        if tilts.filter(~F.col("found")).isEmpty():
            break
        tilts = stored(_newton_step(sizes, tilts, rate, capped), "source-tilts")
    rated = join_null_safe(sizes, tilts, ["source"], "inner")
    return rated.select("source", "size", "n", "source_size", "target", rate.alias("rate"))


def _newton_step(sizes: DataFrame, tilts: DataFrame, rate: Column, capped: Column) -> DataFrame:
    """Each source's tilt after one step on the logarithm of its words, kept between the highest tilt
    known to give too few words and the lowest that gives too many."""
    given = rate * F.col("size") * F.col("n")
    sums = (
        join_null_safe(sizes, tilts.filter(~F.col("found")), ["source"], "inner")
        .groupBy("source")
        .agg(
            F.sum(given).alias("_given"),
            F.sum(F.when(~capped, given * F.col("size") / F.col("unit"))).alias("_slope"),
        )
    )
    missing = F.log(F.col("target") / F.col("_given"))
    low = F.when(missing > 0, F.col("tilt")).otherwise(F.col("low"))
    high = F.when(missing < 0, F.col("tilt")).otherwise(F.col("high"))
    step = F.col("tilt") + missing * F.try_divide("_given", "_slope")
    between = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
    done = F.col("found") | (F.abs(missing) <= TILT_ERROR)
    return join_null_safe(tilts, sums, ["source"], "left").select(
        "source", "source_size", "target", "unit",
        F.when(done, F.col("tilt")).otherwise(between).alias("tilt"),
        F.coalesce(low, F.col("low")).alias("low"), F.coalesce(high, F.col("high")).alias("high"),
        done.alias("found"),
    )


#: What each of a source's largest sizes can add towards its gap, the largest first.
FILLED_GAP = """
aggregate(
  sort_array(collect_list(best), false),
  named_struct('open', max(abs(gap)), 'moves', cast(array() AS array<struct<size: long, change: long>>)),
  (found, best) -> named_struct(
    'open', found.open - best.size * least(floor(found.open / best.size), best.room),
    'moves', array_append(found.moves, named_struct(
      'size', best.size, 'change', least(floor(found.open / best.size), best.room)))),
  found -> found.moves)
"""


def whole_copies(rates: DataFrame, most_copies: int) -> DataFrame:
    """``rates`` with ``copies``, the copies that all n documents of a source and size get together.

    A hash rounds each number up or down. What a source then lacks or has too much is made up for by
    documents that fit into the gap, from large ones to small ones, until none is left that fits.
    """
    chance = F.pmod(F.xxhash64("source", "size"), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(F.col("rate") * F.col("n") + chance)
    sizes = stored(
        rates.withColumns({"copies": copies, "changed": F.lit(True)}).drop("rate"), "size-copies"
    )
    while not sizes.filter("changed").isEmpty():
        gaps = sizes.groupBy("source").agg(
            (F.max("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap")
        )
        room = F.when(F.col("gap") > 0, F.col("n") * most_copies - F.col("copies")).otherwise(
            F.col("copies")
        )
        fits = (room > 0) & F.col("size").between(1, F.abs("gap"))
        off = F.abs("gap") > F.col("target") * COPY_ERROR
        # One size for each doubling of sizes is enough, and keeps the list of a source short.
        moves = (
            join_null_safe(sizes, gaps, ["source"], "inner")
            .filter(fits & off)
            .groupBy("source", F.floor(F.log2("size")).alias("_doubling"))
            .agg(F.max(F.struct("size", room.alias("room"))).alias("best"), F.max("gap").alias("gap"))
            .groupBy("source")
            .agg(F.expr(FILLED_GAP).alias("_moves"), F.signum(F.max("gap")).alias("_sign"))
            .select("source", "_sign", F.inline("_moves"))
            .filter("change > 0")
        )
        change = F.coalesce(F.col("change") * F.col("_sign"), F.lit(0))
        sizes = stored(
            join_null_safe(sizes, moves, ["source", "size"], "left").select(
                "source", "size", "n", "source_size", "target",
                (F.col("copies") + change).cast("long").alias("copies"),
                F.col("change").isNotNull().alias("changed"),
            ),
            "size-copies",
        )
    return sizes.drop("changed")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    most_copies: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often each document goes into the mix.

    Returns ``id``, ``size`` (words; NULL text: 0), ``source_size``, ``target`` (words of the source, and
    words to take from it) and ``copies`` (0 to ``most_copies``). Documents of one source and size get
    equal copies, give or take one, which a hash of the id decides; repeated rows count as documents of
    their own. Documents without a word get one copy. An empty table gives no rows.
    """
    size = F.size(words(F.coalesce(F.col(text_col), F.lit("")))).cast("long")
    docs = stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")
        ),
        "document-sizes",
    )
    sizes = stored(docs.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "sizes")
    targets = source_targets(sizes, weights, most_copies)
    copies = whole_copies(copy_rates(sizes, targets, most_copies), most_copies)
    # Documents of one source and size may be any number. Dealt into about the square root of all
    # documents, they make small groups, and few of them.
    deals = math.isqrt(docs.count()) + 1
    dealt = docs.withColumn("deal", F.pmod(F.xxhash64("id"), F.lit(deals)))
    groups = dealt.groupBy("source", "size", "deal").agg(F.count(F.lit(1)).alias("n_deal"))
    before = Window.partitionBy("source", "size").orderBy("deal")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    groups = join_null_safe(groups, copies, ["source", "size"], "inner").select(
        "source", "size", "deal", "source_size", "target",
        F.expr("copies div n").alias("each"),
        # of the copies that are left, those for this group
        (F.expr("copies % n") - F.coalesce(F.sum("n_deal").over(before), F.lit(0))).alias("more"),
    )
    place = F.row_number().over(Window.partitionBy("source", "size", "deal").orderBy("id"))
    return join_null_safe(dealt, groups, ["source", "size", "deal"], "inner").select(
        "id", "size", "source_size", "target",
        (F.col("each") + (place <= F.col("more")).cast("long")).alias("copies"),
    )
