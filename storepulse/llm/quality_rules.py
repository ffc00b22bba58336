"""Rule-based text quality: a table of thresholds compiled into one Spark projection.

Every measure and every rule is a built-in expression, so the scan, the measures and the verdict
run in one stage without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import SPACES, let, rolling_hashes, words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Very common function words by language.
STOP_WORDS = {
    "en": "the and of to in is that it for on with was are be this by",
    "fr": "le la les de des du et en un une est que pour dans",
    "de": "der die das und den von mit ist im ein eine nicht zu",
    "es": "el los las y que del por con para se una es",
}


class Rule(NamedTuple):
    """``low <= part / whole <= high``; a rule with nothing to divide by is met."""

    name: str
    part: str
    whole: str
    low: float
    high: float


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", 0.0, 0.1),
    Rule("exclamations_per_word", "n_exclamations", "n_words", 0.0, 0.2),
    Rule("capital_share", "n_capitals", "word_chars", 0.0, 0.3),
    # texts in other languages have no listed words, so nothing to divide by
    Rule("stop_word_share", "n_stop_words", "n_listed_words", 0.01, 1.0),
    Rule("duplicate_line_share", "n_dup_lines", "n_lines", 0.0, 0.4),
)


def _kept_chars(text: Column, others: str) -> Column:
    """Number of characters left once runs of ``others`` are taken out."""
    return F.length(F.regexp_replace(text, others, ""))


def repeated_words(word_list: Column, window: int = WINDOW) -> Column:
    """Number of words inside windows of ``window`` words that occur at least twice.

    Windows are compared by 64-bit hash. Texts without a repeated window, nearly all, stop at
    the distinct count; for the others the starts of repeated windows are sorted by hash, then
    by place, and overlapping windows are counted once.
    """

    def covered(starts: Column) -> Column:
        following = F.transform(
            starts,
            lambda s, i: F.least(
                F.lit(window), F.coalesce(F.get(starts, i + 1) - s, F.lit(window))
            ),
        )
        return F.aggregate(following, F.lit(0), lambda a, x: a + x)

    def repeated(hashes: Column) -> Column:
        def starts(ordered: Column) -> Column:
            hit = F.filter(
                ordered,
                lambda x, i: x["h"].eqNullSafe(F.get(ordered, i + 1)["h"])
                | x["h"].eqNullSafe(F.get(ordered, i - 1)["h"]),
            )
            return F.sort_array(F.transform(hit, lambda x: x["i"]))

        ordered = F.sort_array(
            F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(ordered, starts), covered)
        )

    hashes = rolling_hashes(word_list, window)
    return F.when(F.size(word_list) < window, F.lit(0)).otherwise(let(hashes, repeated))


def measures(text: Column, lang: Column) -> Column:
    """All counts that the rules use, as one struct; NULL text counts as empty. ``n_listed_words`` are the
    words of a text in a language with a list of stop words, else 0."""
    stop_words = sorted({word for listed in STOP_WORDS.values() for word in listed.split()})
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _kept_chars(text, r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
            .cast("long")
            .alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            _kept_chars(text, r"[^!]+").cast("long").alias("n_exclamations"),
            _kept_chars(text, r"\P{Lu}+").cast("long").alias("n_capitals"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(stop_words)))
            .cast("long")
            .alias("n_stop_words"),
            F.when(lang.isin(list(STOP_WORDS)), F.size(w)).otherwise(0)
            .cast("long")
            .alias("n_listed_words"),
        )

    return let(words(text, SPACES), counts)


def score_quality(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """One row per input row: the measures, ``base_failed``, the names of failed rules, ``kept``.

    ``base_failed`` marks texts of fewer than 20 words or with over 30 percent of their words in
    repeated eight-word windows. Stop words are asked for only where the language has a list of them; a NULL
    language has none. NULL, empty and blank texts have no words and fail. Repeated
    rows give repeated results, an empty table an empty one.
    """
    measured = docs.select(
        F.col(id_col).alias("doc_id"), measures(F.col(text_col), F.col(lang_col)).alias("m")
    ).select("doc_id", "m.*")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    broken = [
        F.when(
            ~F.try_divide(F.col(r.part), F.col(r.whole)).between(r.low, r.high), F.lit(r.name)
        )
        for r in rules
    ]
    failed = F.array_compact(F.array(*broken)) if rules else F.array().cast("array<string>")
    return measured.select(
        "*", base_failed.alias("base_failed"), failed.alias("failed_rules")
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
