"""Language of whole texts: averaged hashed subword embeddings under a linear softmax.

The model is fitted with stochastic gradient descent on a bounded sample of labelled passages and
is small, so every task predicts with its own copy. Scores are calibrated on passages that the fit
has not seen, and texts below the calibrated threshold are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
BUCKETS = 1 << 14
DIMENSIONS = 16
# Odd multipliers that mix the characters of a subword into one hash.
MIXERS = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))
CHARS_AT_ONCE = 1 << 20
# Share of rightly classified passages that the threshold may reject.
REJECTED_SHARE = 0.001


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket is hit by the text's one- to three-character subwords."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), CHARS_AT_ONCE):
        # two characters more, so that subwords across the border count once each
        part = text[at : at + CHARS_AT_ONCE + 2].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        own = codes.size if at + CHARS_AT_ONCE >= len(text) else codes.size - 2
        mixed = np.zeros(codes.size, np.uint32)
        for size, mixer in enumerate(MIXERS):
            mixed = mixed[: codes.size - size] * np.uint32(31) + codes[size:] * mixer
            buckets = (mixed[:own] ^ (mixed[:own] >> np.uint32(15))) * MIXERS[0]
            counts += np.bincount(buckets >> np.uint32(32 - 14), minlength=BUCKETS)
    return counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    embedding: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        """Logits of texts given as rows of subword counts."""
        shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return shares.astype(np.float32) @ self.embedding @ self.output

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        chances = _softmax(self.logits(subword_counts(text)[None]) / self.temperature)[0]
        best = int(chances.argmax())
        return self.languages[best], min(1.0, float(chances[best]))


def sample_passages(
    labelled: DataFrame,
    per_language: int = 1500,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> list[tuple[str, str]]:
    """(language, passage) of about ``per_language`` texts of each language.

    One pass counts the languages and one keeps the texts whose hash lies below their language's
    rate, so the number of rows that reach the driver does not grow with the table. A passage is
    16 to 512 characters from a hashed place of its text.
    """
    text = F.col(text_col).cast("string")
    rows = labelled.select(
        F.col(lang_col).cast("string").alias("language"),
        text.alias("passage"),
        F.xxhash64(F.col(id_col), text, F.lit(7)).alias("h"),
    ).filter(F.col("language").isNotNull() & (F.length("passage") > 0))
    counts = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not counts:
        return []
    rate = F.create_map(
        *(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n)))
    )
    size = 16 + F.pmod("h", F.lit(497))
    start = 1 + F.pmod(F.shiftright("h", 12), F.greatest(F.length("passage") - size, F.lit(1)))
    kept = rows.filter(F.pmod("h", F.lit(1_000_003)) < rate[F.col("language")] * 1_000_003)
    passages = kept.select("language", F.substring("passage", start, size).alias("passage"), "h")
    found = sorted(passages.collect(), key=lambda r: (r["h"], r["language"], r["passage"]))
    return [(r["language"], r["passage"]) for r in found if LETTER.search(r["passage"])]


def train(
    passages: list[tuple[str, str]],
    epochs: int = 12,
    rate: float = 4.0,
    batch: int = 64,
    seed: int = 5,
) -> LanguageModel:
    """Fit on four fifths of the passages and calibrate on the rest."""
    languages = sorted({lang for lang, _ in passages})
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        languages,
        rng.normal(0, 0.5, (BUCKETS, DIMENSIONS)).astype(np.float32),
        np.zeros((DIMENSIONS, len(languages)), np.float32),
    )
    if not languages:
        return model
    order = rng.permutation(len(passages))
    labels = np.array([languages.index(passages[i][0]) for i in order])
    texts = [passages[i][1] for i in order]
    fitted = max(1, len(texts) * 4 // 5)
    steps = epochs * -(-fitted // batch)
    step = 0
    for _ in range(epochs):
        shuffled = rng.permutation(fitted)
        for at in range(0, fitted, batch):
            rows = shuffled[at : at + batch]
            counts = np.stack([subword_counts(texts[i]) for i in rows])
            shares = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)
            hidden = shares @ model.embedding
            error = _softmax(hidden @ model.output)
            error[np.arange(rows.size), labels[rows]] -= 1
            error *= rate * (1 - step / steps) / rows.size
            back = error @ model.output.T
            model.output -= hidden.T @ error
            model.embedding -= 20 * (shares.T @ back)
            step += 1
    if fitted < len(texts):
        _calibrate(model, texts[fitted:], labels[fitted:])
    return model


def _calibrate(model: LanguageModel, texts: list[str], labels: np.ndarray) -> None:
    """Set the temperature of least log loss, and the threshold that rejects a small share of
    rightly classified passages but never a text with more than even odds."""
    logits = np.concatenate([model.logits(subword_counts(t)[None]) for t in texts])
    own = np.arange(labels.size), labels

    def loss(temperature: float) -> float:
        return -float(np.log(_softmax(logits / temperature)[own] + 1e-12).mean())

    model.temperature = min(np.geomspace(0.1, 10, 41).tolist(), key=loss)
    chances = _softmax(logits / model.temperature)
    right = chances.argmax(axis=1) == labels
    if right.any():
        model.threshold = min(0.5, float(np.quantile(chances.max(axis=1)[right], REJECTED_SHARE)))


def predict(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` of every row's whole text.

    NULL texts and texts without a letter are ``und`` with score 0 and rejected, as is all text
    when the model has no language. Repeated rows stay repeated; an empty table stays empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array([x[0] for x in found], pa.string()),
                pa.array([x[1] for x in found], pa.float64()),
            ]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("t"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
    return scored.withColumn("rejected", rejected(F.col("lang_pred"), F.col("score"), model))


def rejected(language: Column, score: Column, model: LanguageModel) -> Column:
    return (language == UNKNOWN) | (score < model.threshold)


def drop_rejected(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Rows of ``docs``, with all columns, whose language the model does not reject."""
    place = docs.columns.index(text_col)

    def known(text: str | None) -> bool:
        language, score = model.predict(text)
        return language != UNKNOWN and score >= model.threshold

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([known(t.as_py()) for t in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
