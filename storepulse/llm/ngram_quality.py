"""Text quality by the perplexity of an n-gram model that was trained on trusted text.

The model predicts each character from the three before it, with interpolated modified Kneser-Ney
smoothing. The grams of all texts are counted, and joins of these counts with the totals of their
contexts and with the next shorter grams give each gram's probability. The table grows with the
corpus, so texts meet it in shards of bounded size and their parts are summed. Texts whose perplexity
lies outside of what their language's trusted texts show are not kept. Nor are those whose words
follow each other less likely, or repeat more, than in trusted texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import stored
from storepulse.llm.word_order import word_surprise

# Four characters of 16 bits (UTF-16 units) fill a 64-bit number.
ORDER = 4
BITS = 16
CHARS_AT_ONCE = 1 << 20
COUNTED_AT_ONCE = 1 << 23
SHARD_GRAMS = 4_000_000
# A short text's mean is drawn to its language's mean as if it had this many characters more.
PRIOR_CHARS = 200
PRIOR_WORDS = 40
# Share of trusted texts on either side that the limits leave out, and the room beyond them.
TAIL = 0.005
ROOM = 0.05
ROOM_WORDS = 0.3
ROOM_ORDER = 0.1
# Up to this many ids of trusted texts are sent to all texts, so that no text is shuffled.
SENT_IDS = 5_000_000


def grams(text: str) -> Iterator[np.ndarray]:
    """One number for each character of a text with the three before it, in parts of bounded
    length; a text begins after line feeds."""
    units = np.frombuffer(("\n" * (ORDER - 1) + text).encode("utf-16-le", "replace"), "<u2")
    for at in range(0, units.size - ORDER + 1, CHARS_AT_ONCE):
        part = units[at : at + CHARS_AT_ONCE + ORDER - 1].astype(np.uint64)
        found = np.zeros(part.size - ORDER + 1, np.uint64)
        for k in range(ORDER):
            found = found << np.uint64(BITS) | part[k : k + found.size]
        yield found.view(np.int64)


def gram_counts(texts: DataFrame) -> DataFrame:
    """``gram`` and ``n``, how often it stands in trusted texts, for the grams of all texts.

    ``texts`` has ``text`` and ``trusted``. Each task sums before it sends.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[bool, list[np.ndarray]] = {True: [], False: []}

        def counted(trusted: bool) -> pa.RecordBatch:
            parts = waiting[trusted] or [np.zeros(0, np.int64)]
            found, n = np.unique(np.concatenate(parts), return_counts=True)
            waiting[trusted] = []
            return pa.record_batch([pa.array(found), pa.array(n * trusted)], ["gram", "n"])

        size = {True: 0, False: 0}
        for batch in batches:
            for text, trusted in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                for part in grams(text.as_py() or ""):
                    waiting[trusted].append(part)
                    size[trusted] += part.size
                    if size[trusted] >= COUNTED_AT_ONCE:
                        size[trusted] = 0
                        yield counted(trusted)
        yield counted(True)
        yield counted(False)

    shares = texts.select("text", "trusted").mapInArrow(run, "gram bigint, n bigint")
    return shares.groupBy("gram").agg(F.sum("n").alias("n"))


def probabilities(highest: DataFrame) -> DataFrame:
    """``gram``, ``p``, the probability of its last character after the others, and ``p_new``, the
    same for a text that was counted itself: a gram seen once is new to all other texts.

    Below the highest order, a gram's count is the number of characters that were seen before it.
    The discounts of each order come from the numbers of grams seen once to four times. Unseen
    grams take what the discounts left to the next shorter one, in the end an even share for each
    character of the corpus.
    """
    levels = [stored(highest, "gram-counts")]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << BITS * order) - 1).alias("gram")
        counts = levels[-1].groupBy(shorter).agg(F.count_if(F.col("n") > 0).alias("n"))
        levels.append(stored(counts, "gram-counts"))
    found = None
    for order, counts in enumerate(reversed(levels), 1):
        *often, n_grams = counts.agg(
            *(F.count_if(F.col("n") == k) for k in range(1, 5)), F.count("*")
        ).first()
        base = often[0] / max(1, often[0] + 2 * often[1])
        discounts = [0.0] + [
            min(k, max(0.0, k - (k + 1) * base * often[k] / max(1, often[k - 1])))
            for k in range(1, 4)
        ]
        rows = counts.select(
            "gram",
            "n",
            F.get(F.array(*map(F.lit, discounts)), F.least("n", F.lit(3)).cast("int")).alias("less"),
            F.shiftrightunsigned("gram", BITS).alias("context"),
            F.col("gram").bitwiseAND((1 << BITS * (order - 1)) - 1).alias("shorter"),
        )
        totals = rows.groupBy("context").agg(
            F.sum("n").alias("total"), F.sum("less").alias("left_over")
        )
        joined = rows.join(totals, "context")
        if found is None:
            joined = joined.withColumn("p", F.lit(1 / max(1, n_grams)))
        else:
            joined = joined.join(found.select(F.col("gram").alias("shorter"), "p"), "shorter")
        left = F.when(F.col("total") > 0, F.col("left_over") / F.col("total")).otherwise(F.lit(1.0))
        new = F.greatest(left * F.col("p"), F.lit(1e-12))
        p = new + F.when(F.col("n") > 0, (F.col("n") - F.col("less")) / F.col("total")).otherwise(0)
        p_new = F.when(F.col("n") == 1, new).otherwise(p)
        found = stored(joined.select("gram", p.alias("p"), p_new.alias("p_new")), "gram-chances")
    return found


def surprise(docs: DataFrame, table: DataFrame) -> DataFrame:
    """``doc_id``, ``copy``, ``lang``, ``n_chars`` and the negative log-likelihood of each text: ``nats``, and
    ``nats_new`` for texts that were counted themselves.

    ``table`` is that of ``probabilities``. Every shard of it gives each text the part of its sum
    that the shard's grams make up.
    """
    n_shards = -(-table.count() // SHARD_GRAMS) or 1
    shard = F.pmod(F.xxhash64("gram"), F.lit(n_shards))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.drop("text").schema)

    def part_of(number: int) -> DataFrame:
        held = table.filter(shard == number).toArrow()
        known = held["gram"].to_numpy()
        order = np.argsort(known)
        nats = -np.log(np.stack([held["p"].to_numpy(), held["p_new"].to_numpy()], axis=1))
        known, nats = known[order], nats[order].astype(np.float32)

        def total(text: str) -> np.ndarray:
            found = np.zeros(2)
            for part in grams(text) if known.size else ():
                part = np.sort(part)  # neighbours in the table are found faster
                at = np.minimum(np.searchsorted(known, part), known.size - 1)
                found += nats[at[known[at] == part]].sum(axis=0, dtype=np.float64)
            return found

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums = np.array([total(t.as_py() or "") for t in batch.column("text")])
                own, new = map(pa.array, sums.reshape(-1, 2).T)
                rest = batch.drop_columns(["text"])
                yield rest.append_column("nats", own).append_column("nats_new", new)

        return docs.mapInArrow(run, f"{kinds}, nats double, nats_new double")

    # written one by one, so that only one shard is held at a time
    parts = reduce(DataFrame.union, [stored(part_of(k), "surprise") for k in range(n_shards)])
    # repeated rows have equal parts: one mean for all, and as many rows as before
    repeats = F.array_repeat(F.lit(0), (F.count("*") / n_shards).cast("int"))
    return (
        parts.groupBy("doc_id", "copy", "lang", "n_chars")
        .agg(
            (F.avg("nats") * n_shards).alias("nats"),
            (F.avg("nats_new") * n_shards).alias("nats_new"),
            repeats.alias("repeats"),
        )
        .select("doc_id", "copy", "lang", "n_chars", "nats", "nats_new", F.explode("repeats"))
        .drop("col")
    )


def within_limits(
    rows: DataFrame,
    trusted: DataFrame,
    verdict: str,
    total: str,
    size: str,
    prior: int,
    room: float,
    low: bool = True,
) -> DataFrame:
    """``rows`` with the column ``verdict``: whether ``total`` / ``size`` lies within the limits of
    the language's ``trusted`` texts, or only below the upper one."""
    sample = trusted.filter(F.col(size) > 0)
    by_lang = F.grouping_id() == 0
    means = (
        sample.rollup("lang")
        .agg((F.sum(total) / F.sum(size)).alias("mean"), by_lang.alias("own"))
        .filter("own = (lang is not null)")
        .select(F.coalesce("lang", F.lit("")).alias("of"), "mean")
    )

    def drawn(rows: DataFrame, limits: DataFrame) -> DataFrame:
        """Rows with their language's limits, or else those of all languages."""
        every = limits.filter("of = ''").drop("of")
        every = every.toDF(*(f"all_{c}" for c in every.columns))
        found = rows.join(limits, F.col("lang") == F.col("of"), "left").join(
            F.broadcast(every), how="left"
        )
        columns = [F.coalesce(c, f"all_{c}").alias(c) for c in limits.columns if c != "of"]
        return found.select(*rows.columns, *columns)

    level = (F.col(total) + prior * F.col("mean")) / (F.col(size) + prior)
    cuts = F.percentile_approx("level", [TAIL, 1 - TAIL], 10_000)
    limits = (
        drawn(sample, means)
        .withColumn("level", level)
        .rollup("lang")
        .agg(cuts.alias("cuts"), by_lang.alias("own"))
        .filter("own = (lang is not null)")
        .select(
            F.coalesce("lang", F.lit("")).alias("of"),
            (F.get("cuts", F.lit(0)) - room).alias("low"),
            (F.get("cuts", F.lit(1)) + room).alias("high"),
        )
    )
    inside = (level <= F.col("high")) & (level >= F.col("low") if low else F.lit(True))
    return drawn(drawn(rows, means), limits).select(
        *rows.columns, F.coalesce(inside, F.lit(True)).alias(verdict)
    )


def score_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` (per character) and ``kept`` of every row.

    ``trusted`` holds the ids of trusted texts in a column named ``id_col``. Languages without a
    trusted text, and NULL, are held to the limits of all trusted texts. NULL and empty texts have
    no perplexity and are not kept; without any trusted text, all others are. Repeated rows give
    repeated results, an empty table an empty one.
    """
    ids = trusted.select(F.col(id_col).alias("trusted_id")).distinct()
    text = F.col(text_col).cast("string")
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text).alias("copy"),
        F.col(lang_col).cast("string").alias("lang"),
        F.coalesce(F.length(text), F.lit(0)).alias("n_chars"),
        text.alias("text"),
    )
    is_trusted = F.col("trusted_id").isNotNull()

    # beyond that the side without texts is the one to hash, so that texts are not sorted for the join
    ids = ids.hint("broadcast" if ids.count() <= SENT_IDS else "shuffle_hash")

    def flagged(rows: DataFrame) -> DataFrame:
        return rows.join(ids, F.col("doc_id") == F.col("trusted_id"), "left")

    counts = gram_counts(flagged(texts).select("text", is_trusted.alias("trusted")))
    nats = F.when(is_trusted, F.col("nats_new")).otherwise(F.col("nats"))
    rows = flagged(surprise(texts, probabilities(counts))).select(
        "doc_id", "copy", "lang", "n_chars", nats.alias("nats"), is_trusted.alias("trusted")
    )
    by_words = word_surprise(flagged(texts).select("doc_id", "copy", "text", is_trusted.alias("trusted")))
    if by_words is not None:
        found = by_words.withColumnsRenamed({"doc_id": "word_id", "copy": "word_copy"})
        same = F.col("doc_id").eqNullSafe(F.col("word_id")) & (F.col("copy") == F.col("word_copy"))
        rows = rows.join(found, same, "left").drop("word_id", "word_copy")
    rows = stored(rows, "perplexity")
    sample = rows.filter("trusted")
    judged = within_limits(rows, sample, "fits", "nats", "n_chars", PRIOR_CHARS, ROOM)
    fits = F.col("fits")
    if by_words is not None:
        for verdict, total, room in (
            ("likely", "word_nats", ROOM_WORDS),
            ("in_order", "order_nats", ROOM_ORDER),
            ("varied", "n_repeated", ROOM),
        ):
            judged = within_limits(
                judged, sample, verdict, total, "n_words", PRIOR_WORDS, room, low=False
            )
            fits &= F.col(verdict)
    return judged.select(
        "doc_id",
        "lang",
        F.when(F.col("n_chars") > 0, F.exp(F.col("nats") / F.col("n_chars"))).alias("perplexity"),
        ((F.col("n_chars") > 0) & fits).alias("kept"),
    )
