"""How likely the words of a text follow each other, by word n-grams of trusted texts.

The most frequent words of trusted texts are classes of their own, and all others are dealt to a few
shared classes by their hash. A word's chance is that of its class after the classes of the two words
before it, with Witten-Bell smoothing, and in a shared class an even part of that. So the counts of
all trusted texts fit a table of fixed size, and every text meets it where it is read. Trusted texts
are dealt into two halves, each with a model of its own, and are judged by the other half's model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import lower_ascii, stored, words

# Word classes in pairs and, fewer, in triples: one and four million possible combinations.
PAIR_CLASSES = 1024
TRIPLE_CLASSES = 160
PAIRS = PAIR_CLASSES**2
CELLS = PAIRS + TRIPLE_CLASSES**3
# One class in 16 is shared. The first two stand before and after a text's words.
SHARED = 16
START, END, MARKS = 0, 1, 2
WORDS_AT_ONCE = 1 << 20


def _coarse() -> np.ndarray:
    """The class in triples of each class in pairs."""
    found, shared = np.arange(PAIR_CLASSES), TRIPLE_CLASSES // SHARED
    return np.where(found < TRIPLE_CLASSES - shared, found, TRIPLE_CLASSES - shared + found % shared)


COARSE = _coarse()
FIRST_SHARED = PAIR_CLASSES - PAIR_CLASSES // SHARED


def word_hashes(text: Column) -> Column:
    return F.transform(words(lower_ascii(F.coalesce(text, F.lit("")))), lambda w: F.xxhash64(w))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """Each row's word hashes (its column ``words``)."""
    for batch in batches:
        column = batch.column("words")
        for k in range(batch.num_rows):
            own = column[k].values
            yield batch, k, np.zeros(0, np.int64) if own is None else own.to_numpy()


@dataclass
class Vocabulary:
    """Hashes of the most frequent words, ascending, with their ranks from 0, and the number of all
    other words."""

    known: np.ndarray
    rank: np.ndarray
    n_other: int

    def classes(self, text: np.ndarray) -> np.ndarray:
        """Class of each word, after two marks of the start and before one of the end."""
        found = np.full(text.size + 3, START)
        found[-1] = END
        found[2:-1] = FIRST_SHARED + text % (PAIR_CLASSES - FIRST_SHARED)
        if self.known.size:
            at = np.minimum(np.searchsorted(self.known, text), self.known.size - 1)
            own = np.flatnonzero(self.known[at] == text)
            found[own + 2] = MARKS + self.rank[at[own]]
        return found


def cells(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place in the table of the pair and of the triple of classes that end at each word."""
    coarse = COARSE[classes]
    triples = (coarse[:-2] * TRIPLE_CLASSES + coarse[1:-1]) * TRIPLE_CLASSES + coarse[2:]
    return classes[1:-1] * PAIR_CLASSES + classes[2:], PAIRS + triples


def vocabulary(trusted: DataFrame) -> Vocabulary:
    """The vocabulary of all trusted texts (``words``). Each task sums before it sends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [np.zeros(0, np.int64)], 0

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.record_batch([pa.array(found), pa.array(n)], ["word", "n"])

        for _, _, text in _texts(batches):
            waiting.append(text)
            size += text.size
            if size >= 4 * WORDS_AT_ONCE:
                yield counted()
                waiting, size = [np.zeros(0, np.int64)], 0
        yield counted()

    shares = trusted.select("words").mapInArrow(run, "word bigint, n bigint")
    counts = stored(shares.groupBy("word").agg(F.sum("n").alias("n")), "words")
    frequent = counts.orderBy(F.desc("n"), "word").limit(FIRST_SHARED - MARKS).toArrow()
    frequent = frequent["word"].to_numpy()
    rank = np.argsort(frequent)
    return Vocabulary(frequent[rank], rank, counts.count() - frequent.size)


def class_counts(trusted: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each pair and triple of classes stands in the trusted texts (``words``) of each
    ``half``: one row of ``CELLS`` numbers for each half."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * CELLS, np.uint32)
        for batch, k, text in _texts(batches):
            half = batch.column("half")[k].as_py()
            for found in cells(vocabulary.classes(text)):
                np.add.at(sums[half * CELLS :], found, np.uint32(1))
        found = np.flatnonzero(sums)
        for at in range(0, found.size, WORDS_AT_ONCE):
            part = found[at : at + WORDS_AT_ONCE]
            columns = [pa.array(part.astype(np.int32)), pa.array(sums[part].astype(np.int64))]
            yield pa.record_batch(columns, ["cell", "n"])

    shares = trusted.select("words", "half").mapInArrow(run, "cell int, n bigint")
    found = shares.groupBy("cell").agg(F.sum("n").cast("float").alias("n")).toArrow()
    counts = np.zeros(2 * CELLS, np.float32)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(2, CELLS)


class WordModel:
    """Chances of words after the two before them, from the class counts of one half's texts."""

    def __init__(self, counts: np.ndarray, n_other: int) -> None:
        self.counts = counts
        two = counts[:PAIRS].reshape(PAIR_CLASSES, PAIR_CLASSES)
        three = counts[PAIRS:].reshape(-1, TRIPLE_CLASSES)
        # how many kinds follow a context, and with the words; an unseen one leaves all to the shorter
        self.kinds2, self.kinds3 = (np.maximum((n > 0).sum(axis=1), 1) for n in (two, three))
        self.all2 = two.sum(axis=1, dtype=np.float64) + self.kinds2
        self.all3 = three.sum(axis=1, dtype=np.float64) + self.kinds3
        self.single, coarse = (
            (n.sum(axis=0, dtype=np.float64) + 1) / (n.sum(dtype=np.float64) + n.shape[1])
            for n in (two, three)
        )
        self.within = np.minimum(1, self.single / coarse[COARSE])
        self.alone = -np.log(self.single)
        # the even part that each word of a shared class has of it
        in_class = max(1.0, n_other / (PAIR_CLASSES - FIRST_SHARED))
        self.part = np.where(np.arange(PAIR_CLASSES) < FIRST_SHARED, 0, np.log(in_class))

    def nats(self, classes: np.ndarray, pairs: np.ndarray, triples: np.ndarray) -> np.ndarray:
        """Negative log-likelihood of a text's words, and by how much it exceeds that of the same
        words without their order."""
        before, word = classes[1:-1], classes[2:]
        kinds = self.kinds2[before]
        p = (self.counts[pairs] + kinds * self.single[word]) / self.all2[before]
        before = COARSE[classes[:-2]] * TRIPLE_CLASSES + COARSE[before]
        p = (self.counts[triples] * self.within[word] + self.kinds3[before] * p) / self.all3[before]
        in_order = -np.log(p).sum()
        return np.array([in_order + self.part[word].sum(), in_order - self.alone[word].sum()])


def n_repeated(text: np.ndarray) -> int:
    """How many word triples of a text, with the marks around it, it had before."""
    own = np.concatenate([[START, START], text, [END]]).astype(np.int64).view(np.uint64)
    found = np.zeros(own.size - 2, np.uint64)
    for k in range(3):
        found = (found ^ own[k : k + found.size]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return found.size - np.unique(found).size


def word_surprise(texts: DataFrame) -> DataFrame | None:
    """``doc_id``, ``copy``, ``n_words`` (with the end of the text), ``n_repeated``, how many word
    triples the text had before, ``word_nats``, the negative log-likelihood of its words, and
    ``order_nats``, by how much that exceeds the one of the same words without their order.

    ``texts`` has ``doc_id``, ``copy``, ``text`` and ``trusted``. Repeated rows are one text. None
    if there are fewer than two different trusted texts to learn from, or all are of one half.
    """
    half = F.pmod(F.col("copy"), F.lit(2)).cast("int")
    rows = texts.select(
        "doc_id", "copy", "trusted", half.alias("half"), word_hashes(F.col("text")).alias("words")
    )
    trusted = rows.filter("trusted")
    known = vocabulary(trusted)
    counts = class_counts(trusted, known)
    if not counts.any(axis=1).all():
        return None
    models = [WordModel(n, known.n_other) for n in counts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, k, text in _texts([batch]):
                classes = known.classes(text)
                places = cells(classes)
                # a trusted text is judged by the model that has not counted it
                half = batch.column("half")[k].as_py()
                judges = [models[1 - half]] if batch.column("trusted")[k].as_py() else models
                nats = np.mean([model.nats(classes, *places) for model in judges], axis=0)
                found.append((text.size + 1, n_repeated(text), *nats))
            n_words, repeated, nats, order = zip(*found, strict=True) if found else [()] * 4
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    batch.column("copy"),
                    pa.array(n_words, pa.int64()),
                    pa.array(repeated, pa.int64()),
                    pa.array(nats, pa.float64()),
                    pa.array(order, pa.float64()),
                ],
                ["doc_id", "copy", "n_words", "n_repeated", "word_nats", "order_nats"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    columns = "n_words bigint, n_repeated bigint, word_nats double, order_nats double"
    found = rows.mapInArrow(run, f"doc_id {kind}, copy bigint, {columns}")
    return stored(found.dropDuplicates(["doc_id", "copy"]), "word-surprise")
