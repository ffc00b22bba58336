"""Licence notices in texts, found by votes on diagonals.

Every run of three words of every text is joined with the same runs of the known notices. A hit at
text word ``i`` and notice word ``j`` votes for diagonal ``i - j``; a notice that stands in a text
gathers its votes on one diagonal, or on close ones where words were put in or left out. The text there
is then checked for how many different runs of the notice it holds, so that one run that stands there
often counts once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.text import lower_ascii, rolling_hashes, words

RUN = 3
# Words are runs of digits, a-z and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Diagonals at most this far apart are one occurrence with words put in or left out.
SLACK = 4


class Notice(NamedTuple):
    """``least``: share of the notice's word runs that a text must hold. ``phrase``: a short
    phrase that must stand word for word, with every place of it reported."""

    label: str
    text: str
    least: float = 0.6
    phrase: bool = False


NOTICES = (
    Notice("mit", "under the mit license", 1.0, True),
    Notice("apache-2", "apache license version 2", 1.0, True),
    Notice("cc-by-nc", "cc by nc", 1.0, True),
    Notice("gpl-3", "gnu general public license version 3", 1.0),
    Notice("gpl-2", "gnu general public license version 2", 1.0),
    # File headers name the version after the publisher, with "either" if later ones may be used.
    *(
        Notice(
            f"gpl-{version}",
            "gnu general public license as published by the free software foundation "
            f"{either}version {version}",
            1.0,
        )
        for version in (3, 2)
        for either in ("either ", "")
    ),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files to deal in the software without restriction",
    ),
    Notice(
        "apache-2",
        "you may not use this file except in compliance with the license you may obtain a copy "
        "of the license at http www apache org licenses license 2 0",
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
    ),
    Notice(
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
)

MATCH = "label string, phrase boolean, first_word bigint, last_word bigint, score double"


def _words(text: Column) -> Column:
    return words(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS)


def notice_runs(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """One row for each word run of each notice; as small as the list of notices."""
    rows = [(k, *n) for k, n in enumerate(notices)]
    table = spark.createDataFrame(
        rows, "notice int, label string, text string, least double, phrase boolean"
    )
    runs = rolling_hashes(_words(F.col("text")), RUN)
    return table.select(
        "notice", "label", "least", "phrase", F.size(runs).alias("n_runs"), F.posexplode(runs)
    ).withColumnsRenamed({"pos": "notice_word", "col": "run"})


def find_notices(
    docs: DataFrame,
    notices: tuple[Notice, ...] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words`` and ``matches``.

    ``matches`` holds label, first and last word (from 0) and score of each occurrence. NULL and
    empty texts have no words and an empty list. Repeated rows give equal results, as rows are
    known by id and text. Notices need at least three words.
    """
    if any(len(n.text.split()) < RUN for n in notices):
        raise ValueError(f"a notice needs at least {RUN} words")
    known = F.broadcast(notice_runs(docs.sparkSession, notices))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("copy"),
        _words(F.col(text_col)).alias("w"),
    )
    runs = rows.select(
        "doc_id", "copy", F.posexplode(rolling_hashes(F.col("w"), RUN)).alias("word", "run")
    )
    place = ["doc_id", "copy", "notice", "label", "least", "phrase", "n_runs"]
    diagonals = (
        runs.join(known, "run")
        .groupBy(*place, (F.col("word") - F.col("notice_word")).alias("diagonal"))
        .agg(
            F.collect_set("notice_word").alias("found"),
            F.min("notice_word").alias("from_word"),
            F.max("notice_word").alias("to_word"),
        )
    )
    along = Window.partitionBy("doc_id", "copy", "notice").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > SLACK)
    merged = (
        diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("occurrence", F.sum("new").over(along))
        .groupBy(*place, "occurrence")
        .agg(
            (F.size(F.array_distinct(F.flatten(F.collect_list("found")))) / F.first("n_runs")).alias(
                "score"
            ),
            F.min(F.col("diagonal") + F.col("from_word")).cast("long").alias("first_word"),
            F.max(F.col("diagonal") + F.col("to_word") + RUN - 1).cast("long").alias("last_word"),
        )
        .filter("score >= least")
    )
    matches = merged.groupBy("doc_id", "copy").agg(
        F.sort_array(
            F.collect_list(F.struct("label", "phrase", "first_word", "last_word", "score"))
        ).alias("matches")
    )
    a, b = rows.select("doc_id", "copy", F.size("w").cast("long").alias("n_words")), matches
    same = a["doc_id"].eqNullSafe(b["doc_id"]) & (a["copy"] == b["copy"])
    return a.join(b, same, "left").select(
        a["doc_id"],
        "n_words",
        F.coalesce("matches", F.array().cast(f"array<struct<{_typed(MATCH)}>>")).alias("matches"),
    )


def _typed(columns: str) -> str:
    return ", ".join(":".join(c.split()) for c in columns.split(","))
