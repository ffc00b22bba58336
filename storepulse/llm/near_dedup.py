"""Groups of near-duplicate texts: MinHash with tensored banding, confirmed on full shingle sets.

A text's minhashes form a few small collections, and every pair of collections is the key of one
table, so n collections serve n(n-1)/2 tables. Texts that share a key with the first text of their
bucket and agree on half of all minhashes fall into one cluster; buckets that hold unlike texts are
split further. Within a cluster, an index from shingle to texts counts all intersections exactly, and
linked texts are joined into components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.bpe_codec import in_portions
from storepulse.llm.text import stored

IN_COLLECTION = 3
# Chance to lose a pair that is just similar enough.
MISSED = 5e-4
# Share of equal minhashes from which two sets go into one cluster, and from which the one is settled
# there: whatever is similar to it then reaches the first share as well.
CLOSE, SETTLED = 0.5, 0.85
BLOCK_SHINGLES = 2_000_000
# Bytes of text whose words are hashed at once, up to the end of a word.
BLOCK_BYTES = 1 << 18
BLANK = re.compile(rb"[\x20\x09-\x0D]")
IS_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse
INVERSE = pow(BASE, -1, 1 << 64)


@cache
def powers(factor: int, n: int) -> np.ndarray:
    """1, factor, factor ** 2, ... as n unsigned 64-bit numbers, which wrap around."""
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, factor, np.uint64)], dtype=np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word: its bytes as the digits of a number to the base ``BASE``.

    Running sums over the text give the number of every word without a Python object for each.
    """
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(text):
        blank = BLANK.search(text, at + BLOCK_BYTES)
        end = blank.start() if blank else len(text)
        block = np.frombuffer(text, np.uint8, end - at, at)
        size = 1 << (block.size + 1).bit_length()
        blanks, sums = np.ones(block.size + 2, bool), np.zeros(block.size + 1, np.uint64)
        blanks[1:-1] = IS_BLANK[block]
        edges = np.flatnonzero(blanks[1:] != blanks[:-1])
        np.cumsum(block * powers(BASE, size)[: block.size], out=sums[1:])
        starts, ends = edges[::2], edges[1::2]
        found.append((sums[ends] - sums[starts]) * powers(INVERSE, size)[starts])
        at = end
    return np.concatenate(found)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of a text with A-Z in lower case; a
    shorter text is one run, and a text without words has none."""
    hashes = mixed(word_hashes((text or "").encode().lower()))
    size = min(size, hashes.size)
    if not size:
        return hashes
    runs = np.full(hashes.size - size + 1, size, np.uint64)
    for at in range(size):
        runs = mixed(runs) + hashes[at : at + runs.size]
    runs = np.sort(mixed(runs))
    return runs[np.flatnonzero(np.diff(runs, prepend=~runs[:1]))]


def n_collections(similarity: float) -> int:
    """Fewest collections of which a pair of this similarity shares two, but for ``MISSED``."""
    same, n = similarity**IN_COLLECTION, 2
    while (1 - same) ** n + n * same * (1 - same) ** (n - 1) > MISSED:
        n += 1
    return n


def sketches(
    docs: DataFrame, size: int, similarity: float, id_col: str, text_col: str
) -> DataFrame:
    """``id``, ``copy`` (hash of the text), ``n_shingles``, ``set`` (hash of the shingle set),
    ``minhashes`` (one byte each) and ``collections`` (one hash each)."""
    n = n_collections(similarity)
    rng = np.random.default_rng(3)
    factors = rng.integers(0, 1 << 31, n * IN_COLLECTION).astype(np.uint32) * np.uint32(2) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_portions(batch, text=2):
                found = []
                for text in part.column(2):
                    own = shingles(text.as_py(), size)
                    if not own.size:
                        found.append((0, None, None, None))
                        continue
                    halves = own.astype(np.uint32)  # 32-bit products run several at a time
                    least = np.array([(halves * f).min() for f in factors]).astype(np.uint64)
                    joined = np.zeros(n, np.uint64)
                    for part_of in least.reshape(n, IN_COLLECTION).T:
                        joined = mixed(joined + part_of)
                    found.append(
                        (
                            own.size,
                            xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63),
                            mixed(least).astype(np.uint8).tobytes(),
                            joined.view(np.int64),
                        )
                    )
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
                columns = [
                    pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds)
                ]
                names = ["id", "copy", "n_shingles", "set", "minhashes", "collections"]
                yield pa.record_batch([part.column(0), part.column(1), *columns], names)

    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("copy"), text.alias("t"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run,
        f"id {kind}, copy bigint, n_shingles bigint, set bigint, minhashes binary, "
        "collections array<bigint>",
    )


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, for edges ``a``, ``b``.

    In turns, every node hands its larger and its smaller neighbours to the smallest one it knows,
    until only stars around the roots are left. No node's neighbours are gathered in one place.
    """
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges = stored(edges.filter("a != b").select(pair).distinct(), "edges")
    state = edges.agg(F.count("*"), F.sum(F.hash("a", "b"))).first()
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = (
            both.join(least, "a")
            .filter("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
            .distinct()
        )
        # the smallest neighbour of each node; a row keeps its own neighbour to hand on
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b != m").select(F.col("b").alias("a"), "m")
        edges = stored(smaller.union(least).toDF("a", "b").distinct(), "edges")
        before, state = state, edges.agg(F.count("*"), F.sum(F.hash("a", "b"))).first()
        if state == before:
            return edges.toDF("node", "root")


def compared(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """``pairs`` of ``set`` and ``first`` with ``same``, the share of minhashes that agree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (
                    np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(
                        batch.num_rows, -1
                    )
                    for k in (3, 4)
                )
                columns = [*batch.columns[:3], pa.array((a == b).mean(axis=1))]
                yield pa.record_batch(columns, ["set", "first", "keys", "same"])

    both = pairs.join(marks, "set").join(marks.toDF("first", "first_minhashes"), "first")
    return both.select("set", "first", "keys", "minhashes", "first_minhashes").mapInArrow(
        run, "set bigint, first bigint, keys array<bigint>, same double"
    )


def clusters(sets: DataFrame) -> DataFrame:
    """``node`` (a set) and ``root`` (its cluster) of sets that may have a similar one.

    ``sets`` has one row for each distinct shingle set. The first set of each bucket is found by
    aggregation and joined back, which Spark can split where a bucket is very large. A bucket in
    which a set is unlike the first one, as with texts that share some boilerplate, is split by one
    more minhash and gone through again without its first set and those settled beside it, until no
    bucket holds unlike sets.
    """
    n = F.size("collections")
    pairs = F.flatten(
        F.transform(
            "collections",
            lambda x, i: F.transform(
                F.slice("collections", i + 2, n), lambda y, j: F.xxhash64(i, j, x, y)
            ),
        )
    )
    marks = sets.select("set", "minhashes")
    keyed = sets.select("set", F.explode(pairs).alias("key"))
    # each bucket picks its own minhash, so that one difference does not part a pair everywhere
    place = F.pmod("key", F.octet_length("minhashes")).cast("int") + 1
    narrower = F.xxhash64("key", F.substring("minhashes", place, F.lit(1)))
    edges = []
    while True:
        firsts = (
            keyed.groupBy("key")
            .agg(F.min("set").alias("first"), F.max("set").alias("last"))
            .filter("first < last")
            .select("key", "first")
        )
        together = keyed.join(firsts, "key").filter("set != first").groupBy("set", "first")
        met = stored(compared(together.agg(F.collect_list("key").alias("keys")), marks), "met")
        close = met.filter(F.col("same") >= CLOSE)
        edges.append(close.select(F.col("set").alias("a"), F.col("first").alias("b")))
        unlike = met.filter(F.col("same") < CLOSE)
        mixed_keys = unlike.select(F.explode("keys").alias("key")).distinct()
        if mixed_keys.isEmpty():
            return components(reduce(DataFrame.union, edges))
        unsettled = met.filter(F.col("same") < SETTLED)
        left = unsettled.select("set", F.explode("keys").alias("key")).join(mixed_keys, "key")
        keyed = stored(left.join(marks, "set").select("set", narrower.alias("key")), "left")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Index of the first set that each set is connected with through pairs whose intersection has
    ``percent`` or more of their union."""
    sizes = np.array([s.size for s in sets], np.int64)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    holders = owner[np.argsort(shingle, kind="stable")]
    ends = np.cumsum(np.bincount(shingle))
    starts = np.r_[0, ends[:-1]]
    own_starts = np.cumsum(sizes) - sizes
    root = np.arange(len(sets))
    for k in range(len(sets) - 1):
        if not root.any():
            break
        own = shingle[own_starts[k] : own_starts[k] + sizes[k]]
        lengths = ends[own] - starts[own]
        first = np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths)
        shared = np.bincount(holders[first + np.arange(first.size)], minlength=len(sets))
        near = 100 * shared >= percent * (sizes + sizes[k] - shared)
        near[k] = True
        roots = np.unique(root[near])
        root[np.isin(root, roots)] = roots[0]
    return root


def find_groups(
    docs: DataFrame,
    size: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row, as in ``text_groups``."""
    return text_groups(docs, size, percent, id_col, text_col).drop("copy")


def keep_one_of_each(
    docs: DataFrame,
    size: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with only the smallest id of each group of near-duplicates. Of rows that share an id, only
    those whose own text is a copy go."""
    copies = text_groups(docs, size, percent, id_col, text_col).filter(~F.col("kept"))
    copies = copies.select(F.col("doc_id").alias("_copy_id"), F.col("copy").alias("_copy")).distinct()
    text = F.xxhash64(F.col(text_col).cast("string"))
    same = F.col(id_col).eqNullSafe(F.col("_copy_id")) & (text == F.col("_copy"))
    # the side without texts is the one to hash, so that texts are not sorted for the join
    return docs.join(copies.hint("shuffle_hash"), same, "left_anti")


def text_groups(
    docs: DataFrame, size: int, percent: int, id_col: str, text_col: str
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``copy`` of every row.

    Texts are linked if the intersection of their sets of ``size``-word shingles has ``percent`` or
    more of the union. ``component_id`` is the smallest id that is reachable over links, and ``kept``
    marks the row that has it. NULL texts and texts without words have no shingles, no links and
    stay. ``copy``, the hash of the text, tells rows of one id apart: each has the component of its own
    text. An empty table gives an empty one.
    """
    rows = stored(sketches(docs, size, percent / 100, id_col, text_col), "sketches")
    with_words = rows.filter("n_shingles > 0")
    distinct = stored(with_words.drop("id", "copy").dropDuplicates(["set"]), "shingle-sets")
    cluster = clusters(distinct)
    # roots are members too; a cluster's sets are dealt to blocks, and every two blocks meet once
    members = cluster.union(cluster.select("root", "root").distinct()).toDF("set", "cluster")
    first_ids = with_words.groupBy("set").agg(
        F.min("id").alias("first_id"), F.min(F.struct("id", "copy")).alias("source")
    )
    sized = members.join(distinct.select("set", "n_shingles"), "set")
    blocks = sized.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")),
    )
    placed = (
        members.join(blocks, "cluster")
        .join(first_ids, "set")
        .select("set", "cluster", "source", F.inline(meetings))
    )
    text = F.col(text_col).cast("string")
    texts = docs.select(
        F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("copy")).alias("own"),
        text.alias("text"),
    )
    # the side without texts is the one to hash, so that texts are not sorted for the join
    met = texts.join(placed.hint("shuffle_hash"), F.col("own").eqNullSafe(F.col("source")))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set")
        sets = group["set"].to_numpy()
        root = linked([shingles(text, size) for text in group["text"]], percent)
        joined = np.flatnonzero(root != np.arange(root.size))
        return pd.DataFrame({"a": sets[joined], "b": sets[root[joined]]})

    edges = (
        met.select("cluster", "x", "y", "set", "text")
        .groupBy("cluster", "x", "y")
        .applyInPandas(link, "a bigint, b bigint")
    )
    joined = components(edges)
    group_of = first_ids.join(joined, F.col("set") == F.col("node"), "left").select(
        "set", F.coalesce("root", "set").alias("root"), "first_id"
    )
    smallest = group_of.groupBy("root").agg(F.min("first_id").alias("component"))
    by_set = group_of.join(smallest, "root").select(F.col("set").alias("of_set"), "component")
    found = rows.join(by_set, F.col("set") == F.col("of_set"), "left")
    component = F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("component"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
        "copy",
    )
