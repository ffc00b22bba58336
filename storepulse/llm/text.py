"""Text expressions and table helpers that several corpus operators share."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.session import work_dir
from storepulse.sources.tables import table_path

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Texts of ASCII alone take Spark's faster ``lower``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column, separators: str = SPACES) -> Column:
    """The non-empty pieces of ``text`` between ``separators``; NULL text gives NULL."""
    return F.array_remove(F.split(text, separators, -1), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def rolling_hashes(items: Column, window: int) -> Column:
    """Array of 64-bit hashes, one for each run of ``window`` neighbouring items.

    Hashes of shorter runs are joined two by two, so a window costs about log2(window) steps.
    (``slice`` inside a lambda copies its whole array each time.) Fewer items than ``window``
    give an empty array.
    """

    def joined(hashes: Column, step: int) -> Column:
        return let(
            hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step)))
        )

    hashes, width = F.transform(items, lambda x: F.xxhash64(x)), 1
    while width < window:
        step = min(width, window - width)
        hashes, width = joined(hashes, step), width + step
    return let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (window - 1), F.lit(0))))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared checkpoint folder and read it back.

    It cuts the lineage like a checkpoint, so a lost executor costs no earlier stage, but keeps
    columns compressed and prunable.
    """
    path = work_dir(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
