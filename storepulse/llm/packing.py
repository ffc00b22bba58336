"""Pack documents into training sequences in the order of a space-filling curve.

Each document's hashed token vector is projected to a few dimensions and placed on a Hilbert curve,
so documents that follow each other in a sequence are alike. All tokens in that order form one long
line, which is cut every ``length`` tokens: only the very last sequence needs padding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import erf, sqrt

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.bpe_codec import WORDS, Vocabulary, in_portions, vocabulary
from storepulse.llm.text import stored

LENGTH = 1024
END_OF_DOCUMENT = 0
DIMENSIONS = 4
BITS = 12
HASHED = 1 << 12
WHITE_SPACE = re.compile(r"\s+")
# tiktoken's splitting runs out of stack in white space of about a million characters.
LONG_SPACE = 100_000


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``points`` (integers below 2**bits) on the Hilbert curve.

    From the highest bit down, each level's bits decide how the rest of the cube is turned, after
    Skilling's transposed form of the curve; the turned bits are then interleaved.
    """
    x = points.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for axis in range(len(x)):
            swapped = np.where(x[axis] & level, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(x[axis] & level, low, swapped)
            x[axis] ^= swapped
        level >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


def curve_keys(token_lists: list[np.ndarray]) -> np.ndarray:
    """Curve place of each document from its token counts, hashed to ``HASHED`` buckets.

    The unit-length count vector times fixed normal weights gives about normal coordinates for any
    corpus; their distribution function spreads them over the grid.
    """
    weights = np.random.default_rng(11).normal(size=(HASHED, DIMENSIONS))
    counts = np.stack([np.bincount(t % HASHED, minlength=HASHED) for t in token_lists])
    counts = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    spread = np.vectorize(lambda z: 0.5 + 0.5 * erf(z / sqrt(2)))(counts @ weights)
    grid = np.minimum((spread * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)
    return hilbert_keys(grid, BITS)


@lru_cache(maxsize=1)
def encoder(definition: str) -> tiktoken.Encoding:
    """Encoder of a ``tokenizers`` BPE file whose ids follow the order of its merges."""
    vocab = Vocabulary(definition)
    special = {text: int(np.frombuffer(i, "<u4")[0]) for text, i in vocab.special.items()}
    ranks = {token: i for i, token in enumerate(vocab.token_bytes) if i not in special.values()}
    return tiktoken.Encoding(
        "corpus", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=special
    )


def token_ids(text: str, definition: str) -> np.ndarray:
    """Ids of a text. One with very long white space takes the slower encoder, which has no limit."""
    if len(text) > LONG_SPACE and any(
        m.end() - m.start() > LONG_SPACE for m in WHITE_SPACE.finditer(text)
    ):
        return np.frombuffer(vocabulary(definition).encode([text])[0], "<u4")
    return encoder(definition).encode_to_numpy(text, allowed_special="all")


def tokenized(docs: DataFrame, definition: str, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``curve``, ``n_tokens`` and ``ids`` with the end mark; ids take two bytes where
    the vocabulary allows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = "<u2" if encoder(definition).max_token_value < 1 << 16 else "<u4"
        for part in chain.from_iterable(map(in_portions, batches)):
            texts = part.column(1).to_pylist()
            ids = [np.append(token_ids(t or "", definition), END_OF_DOCUMENT) for t in texts]
            keys = [curve_keys(ids[at : at + 256]) for at in range(0, len(ids), 256)]
            columns = [
                part.column(0),
                pa.array(np.concatenate(keys) if keys else [], pa.int64()),
                pa.array([x.size for x in ids], pa.int64()),
                pa.array([x.astype(width).tobytes() for x in ids], pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "curve", "n_tokens", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("t"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, curve bigint, n_tokens bigint, ids binary")


def starts_in_order(tokens: DataFrame) -> DataFrame:
    """``row`` and ``at``, the tokens before each document in curve order.

    Range partitions are summed on their own and shifted by the sums of those before them, of which
    there is one row a partition; no task sees all documents.
    """
    ranged = stored(
        tokens.select("curve", "doc_id", "row", "n_tokens")
        .repartitionByRange("curve", "doc_id", "row")
        .withColumn("part", F.spark_partition_id()),
        "curve-order",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    shifts = sums.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shift"))
    inside = Window.partitionBy("part").orderBy("curve", "doc_id", "row")
    return (
        ranged.withColumn("upto", F.sum("n_tokens").over(inside))
        .join(F.broadcast(shifts), "part")
        .select("row", (F.col("shift") + F.col("upto") - F.col("n_tokens")).alias("at"))
    )


def pack(
    docs: DataFrame,
    definition: str,
    length: int = LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (tokens of the document before it),
    ``ids`` (binary, little-endian unsigned 32-bit), ``length``, ``doc_tokens``, ``sequence_id``
    and ``offset`` in that sequence.

    Sequences are full but for the last. Each document ends with token 0, so NULL and empty texts
    take one token. Repeated rows are packed as often as they stand; an empty table has no pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            at = batch.column(3).to_numpy()
            n_pieces = (at + sizes - 1) // length - at // length + 1
            row = np.repeat(np.arange(sizes.size), n_pieces)
            nth = np.arange(row.size) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            sequence = at[row] // length + nth
            start = np.maximum(sequence * length - at[row], 0)
            end = np.minimum((sequence + 1) * length - at[row], sizes[row])
            texts = batch.column(1)
            for first in range(0, row.size, 4096):
                part = slice(first, first + 4096)
                ids, own = [], (-1, None)
                for k, a, b in zip(row[part].tolist(), start[part], end[part], strict=True):
                    if own[0] != k:
                        data = texts[k].as_py()
                        own = k, np.frombuffer(data, f"<u{len(data) // sizes[k]}")
                    ids.append(own[1][a:b].astype("<u4").tobytes())
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(row[part])),
                        pa.array(start[part]),
                        pa.array((end - start)[part]),
                        pa.array(sizes[row[part]]),
                        pa.array(sequence[part]),
                        pa.array((at[row] + start - sequence * length)[part]),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    tokens = stored(
        tokenized(docs, definition, id_col, text_col).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "tokens",
    )
    placed = tokens.join(starts_in_order(tokens), "row")
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return placed.select("doc_id", "ids", "n_tokens", "at").mapInArrow(
        cut,
        f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
        "offset bigint, ids binary",
    )
