"""Remove passages that repeat across a corpus, by windows of three consecutive lines.

A line ends at a line feed or after a sentence, so that passages inside a long paragraph count too.
Every window of three lines that hold a word is hashed, unless it is but a few short sentences. Of equal windows, the first in the order of
documents stays and the lines of all later ones go; overlapping windows cover passages of any
length. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import let, rolling_hashes, stored

WINDOW = 3
# Line feeds before a line that holds a word; blank lines thus belong to the line before them.
LINE_BREAK = r"\n(?=[^\n]*[^\x20\x09-\x0D])"
# The last blank after a sentence mark, which a closing quote or bracket may follow. Marks after a
# single character end no sentence, as in initials, "e.g." and numbered items. Most blanks follow a
# letter, which the first test rules out at little cost.
SENTENCE_BREAK = (
    r"\x20(?<![A-Za-z0-9,]\x20)(?<=[^\x20\x09-\x0D.]{2}\x20?[.!?…][\"')\]»”’]?\x20{1,4})(?=[^\x20\x09-\x0D])"
)
BLANKS = " \t\n\x0b\x0c\r"
# Characters of a window in which a sentence mark ended a line. Short sentences such as "Yes. No. Maybe."
# stand in unrelated texts.
LEAST_SENTENCES = 40


def _lines(text: Column) -> Column:
    """The lines in order, each with ``feeds``, the number of line breaks before it."""
    return F.flatten(
        F.transform(
            F.split(text, LINE_BREAK, -1),
            lambda line, feeds: F.transform(
                F.split(line, SENTENCE_BREAK, -1),
                lambda part: F.struct(feeds.alias("feeds"), part.alias("text")),
            ),
        )
    )


def _joined(lines: Column) -> Column:
    """Text of the lines, with a line feed wherever one stood between two of them."""

    def with_break(line: Column, i: Column) -> Column:
        same = F.get(lines, i - 1)["feeds"] == line["feeds"]
        before = F.when(i == 0, "").when(same, " ").otherwise("\n")
        return F.concat(before, line["text"])

    return F.array_join(F.transform(lines, with_break), "")


def repeated_lines(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """``id``, ``copy`` and ``removed``, the places (from 0) of the lines to take out, for the rows
    (``id``, ``copy``, ``text``) that hold a later occurrence of a window."""
    bare = F.transform(
        _lines(F.col("text")), lambda line: line.withField("text", F.rtrim(line["text"], F.lit(BLANKS)))
    )

    def counts(lines: Column, i: Column) -> Column:
        """Whether the window from line ``i`` on is a passage. Blank lines at a text's head are no line
        of their own."""
        feeds = F.get(lines, i + (window - 1))["feeds"] - F.get(lines, i)["feeds"]
        size = sum((F.length(F.get(lines, i + k)["text"]) for k in range(window)), F.lit(0))
        long_enough = (feeds == window - 1) | (size >= LEAST_SENTENCES)
        return long_enough & ((i > 0) | (lines[0]["text"] != ""))

    hashes = let(
        bare,
        lambda lines: F.transform(
            rolling_hashes(F.transform(lines, lambda line: line["text"]), window),
            lambda h, i: F.when(counts(lines, i), h),
        ),
    )
    windows = stored(
        rows.select("id", "copy", F.posexplode(hashes).alias("line", "hash")).filter(
            F.col("hash").isNotNull()
        ),
        "line-windows",
    )
    place = F.struct("id", "copy", "line")
    # stored, so that Spark can split the join where one window stands in very many texts
    repeated = stored(
        windows.groupBy("hash")
        .agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("hash", "first"),
        "repeated-windows",
    )
    later = windows.join(repeated, "hash").filter(place > F.col("first"))
    covered = F.transform(
        F.collect_set("line"), lambda at: F.sequence(at, at + F.lit(window - 1))
    )
    return later.groupBy("id", "copy").agg(F.array_distinct(F.flatten(covered)).alias("removed"))


def dedup_lines(
    docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages taken out of the text.

    ``n_removed_lines`` is added (or replaced) and counts the lines taken out. A text may become
    empty. NULL texts stay NULL, and texts of fewer than three lines stay as they are. Rows equal in
    id and text are one document, and both stay. An empty table stays empty.
    """
    text = F.col(text_col)
    removed = repeated_lines(
        docs.select(
            F.col(id_col).alias("id"), F.xxhash64(text).alias("copy"), text.alias("text")
        ).filter(F.col("text").isNotNull()),
        window,
    ).withColumnsRenamed({"id": "removed_id", "copy": "removed_copy"})
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("copy")
    )
    same = F.col("id").eqNullSafe(F.col("removed_id")) & (F.col("copy") == F.col("removed_copy"))

    def without(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
        return let(F.transform(F.sort_array(kept), lambda i: F.get(lines, i)), _joined)

    own_text = F.col("row").getField(text_col)
    cleaned = F.when(F.col("removed").isNull(), own_text).otherwise(let(_lines(own_text), without))
    n_removed = F.coalesce(F.size("removed"), F.lit(0)).cast("long")
    # the side without texts is the one to hash, so that texts are not sorted for the join
    return rows.join(removed.hint("shuffle_hash"), same, "left").select(
        F.col("row").withField(text_col, cleaned).withField("n_removed_lines", n_removed).alias("r")
    ).select("r.*")
