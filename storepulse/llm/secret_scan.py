"""Credentials in texts, told apart by how widely each value is owned.

Patterns find candidates in every text. The hash of each value is then counted over the whole
corpus: a value that many owners hold is an example copied from documentation; one that few hold
looks live, if it has a digit, as ordinary words like "required" have none. A value found that way also counts where it stands without its keyword. Everything runs
as DataFrame functions; places are counted in code points.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.text import stored


class Kind(NamedTuple):
    """``group`` of the pattern is the secret value, which has ``least`` characters or more."""

    name: str
    pattern: str
    group: int
    least: int


KINDS = (
    Kind(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 16),
    Kind("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Any other run with a digit, between dots or across them; it counts only if its value is known from
# one of the kinds above. Without a digit, "password: required" would mask a common word everywhere.
BARE = (
    Kind("reuse", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{8,}", 0, 8),
    Kind(
        "reuse",
        r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[A-Za-z0-9+/_=-]+\.+[A-Za-z0-9+/_=-])"
        r"[A-Za-z0-9+/_.=-]{7,}[A-Za-z0-9+/_=-]",
        0,
        8,
    ),
)
NAMES = [k.name for k in (*KINDS, *BARE)]
# A value held by this many owners is taken for a published example.
EXAMPLE_OWNERS = 5
MASK = "[REDACTED]"


def _found(text: Column, kind: Kind, number: int) -> Column:
    """Matches of one kind with the length of the text between each and the one before it."""
    parts = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)).alias("value"),
    )
    return F.transform(
        F.filter(parts, lambda p: p["match"].isNotNull()),
        lambda p, i: F.struct(
            F.lit(number).alias("kind"),
            i.alias("nth"),
            F.length(p["between"]).alias("between"),
            F.length(p["match"]).alias("size"),
            F.length(p["value"]).alias("value_size"),
            # a value at the end of a sentence takes the full stop with it
            F.xxhash64(F.rtrim(p["value"], F.lit("."))).alias("value"),
            p["value"].rlike("[0-9]").alias("has_digit"),
        ),
    )


def candidates(rows: DataFrame) -> DataFrame:
    """Each candidate of the rows (``id``, ``copy``, ``repository``, ``owner``, ``text``) with
    ``kind`` (its place in ``NAMES``), ``start``, ``end`` and the hash of its value."""
    kinds = [*KINDS, *BARE]
    found = F.flatten(F.array(*(_found(F.col("text"), k, n) for n, k in enumerate(kinds))))
    keys = ["id", "copy", "repository", "owner"]
    least = F.array(*(F.lit(k.least) for k in kinds))
    so_far = Window.partitionBy(*keys, "kind").orderBy("nth")
    return (
        rows.select(*keys, F.inline(found))
        .distinct()  # repeated rows are one document
        .withColumn("end", F.sum(F.col("between") + F.col("size")).over(so_far))
        .withColumn("start", F.col("end") - F.col("size"))
        .filter(F.col("value_size") >= F.get(least, F.col("kind")))
        .select(*keys, "kind", "start", "end", "value", "has_digit")
    )


def secret_spans(rows: DataFrame, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``id``, ``copy`` and ``spans`` (in order of start, then kind) of rows that hold a secret."""
    found = stored(candidates(rows), "secret-candidates")
    is_bare = F.col("kind") >= len(KINDS)
    owned = (
        found.filter(~is_bare)
        .groupBy("value")
        .agg(
            F.count_distinct("repository").alias("n_repositories"),
            F.count_distinct("owner").alias("n_owners"),
        )
    )
    place = Window.partitionBy("id", "copy").orderBy("start")
    ended = F.max(F.when(~is_bare, F.col("end"))).over(place)
    begins = F.min(F.when(~is_bare, F.col("start"))).over(
        place.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    )
    free = F.coalesce(ended <= F.col("start"), F.lit(True)) & F.coalesce(
        begins >= F.col("end"), F.lit(True)
    )
    span = F.struct(
        "start",
        "kind",
        "end",
        "n_repositories",
        "n_owners",
        (F.col("has_digit") & (F.col("n_owners") < example_owners)).alias("live"),
    )
    return (
        found.join(owned, "value")
        .withColumn("free", free)
        .filter(~is_bare | F.col("free"))
        .groupBy("id", "copy")
        .agg(F.sort_array(F.collect_set(span)).alias("spans"))
    )


def _with_spans(
    docs: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str
) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its ``spans`` (NULL: none)."""
    id_, text = F.col(id_col), F.col(text_col)
    spans = secret_spans(
        docs.select(
            id_.alias("id"),
            F.xxhash64(text).alias("copy"),
            F.col(repository_col).alias("repository"),
            F.col(owner_col).alias("owner"),
            text.alias("text"),
        )
    ).withColumnsRenamed({"id": "span_id", "copy": "span_copy"})
    rows = docs.select(F.struct("*").alias("row"), id_.alias("id"), F.xxhash64(text).alias("copy"))
    same = F.col("id").eqNullSafe(F.col("span_id")) & (F.col("copy") == F.col("span_copy"))
    # the side without texts is the one to hash, so that texts are not sorted for the join
    return rows.join(spans.hint("shuffle_hash"), same, "left").select("row", "id", "spans")


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: start, kind, end (exclusive), the numbers of distinct
    repositories and owners that hold the value, and ``live`` for values of few owners that have a digit.

    NULL and empty texts have an empty list. Rows equal in id and text get equal results; NULL
    owners and repositories do not count. An empty table gives an empty one.
    """
    needed = docs.select(*{id_col, text_col, repository_col, owner_col})
    found = _with_spans(needed, id_col, text_col, repository_col, owner_col)
    none = F.array().cast(found.schema["spans"].dataType)
    return found.select(F.col("id").alias("doc_id"), F.coalesce("spans", none).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
) -> DataFrame:
    """All rows and columns of ``docs`` with live secrets masked in the text; examples stay."""
    text = F.col("row").getField(text_col)
    live = F.filter("spans", lambda s: s["live"])

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"].cast("int") - done["at"])
        return F.struct(
            F.greatest(done["at"], span["end"].cast("int")).alias("at"),
            F.when(
                span["start"] >= done["at"], F.concat(done["text"], gap, F.lit(MASK))
            ).otherwise(done["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate(
        live,
        start,
        add,
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    cleaned = F.when(F.size(live) > 0, masked).otherwise(text)
    found = _with_spans(docs, id_col, text_col, repository_col, owner_col)
    return found.select(F.col("row").withField(text_col, cleaned).alias("r")).select("r.*")
