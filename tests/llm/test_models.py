"""Language and text-quality models: accuracy on held-out documents, and odd rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from corpus import documents, prose
from storepulse.llm import language_id, ngram_quality, queries, word_order
from storepulse.llm.ngram_quality import gram_counts, grams, probabilities, score_perplexity

ODD = [None, "", "12 34 !", "?"]


def test_languages_of_held_out_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    found = queries.document_languages(spark, data_dir).filter("held_out")
    known = found.join(truth, "doc_id").filter("lang is not null and lang_pred != 'und'")
    share = known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert known.count() > 50 and share > 0.95


def test_texts_without_a_letter_have_no_language(spark):
    docs = documents(spark, [*ODD, "some words"])
    model = language_id.train([("en", "the words of the text"), ("de", "die Wörter des Textes")] * 20)
    rows = {r["doc_id"]: r for r in language_id.predict(docs, model).collect()}
    assert all(rows[k]["lang_pred"] == "und" and rows[k]["rejected"] for k in range(1, 5))
    assert rows[5]["lang_pred"] in ("en", "de") and 0 <= rows[5]["score"] <= 1
    untrained = language_id.train([])
    assert {r["lang_pred"] for r in language_id.predict(docs, untrained).collect()} == {"und"}


def test_perplexity_keeps_prose_and_drops_noise(spark):
    prose = "The shop opens in the morning, and the people of the town buy bread there. " * 4
    noise = "xq zkv jjq wvx qqz kxj vvq zzx " * 10
    docs = documents(spark, [prose] * 8 + [noise, None, ""], langs=["en"] * 7 + [None] * 4)
    trusted = docs.filter("doc_id < 5").select("doc_id")
    rows = {r["doc_id"]: r for r in score_perplexity(docs, trusted).collect()}
    assert len(rows) == 11
    assert all(rows[k]["kept"] for k in range(1, 9)) and not rows[9]["kept"]
    assert rows[9]["perplexity"] > 2 * rows[1]["perplexity"]
    assert all(rows[k]["perplexity"] is None and not rows[k]["kept"] for k in (10, 11))
    free = score_perplexity(docs, trusted.limit(0)).collect()
    assert {r["doc_id"] for r in free if r["kept"]} == set(range(1, 10))
    assert score_perplexity(docs.limit(0), trusted).count() == 0


def test_shards_of_the_gram_table_add_up(spark, monkeypatch):
    texts = [" ".join(prose(k, 60)) for k in range(6)] + ["東京 is 😀", "東京 is 😀", None]
    docs = documents(spark, texts)
    docs = docs.union(docs.filter("doc_id in (2, 9)"))
    trusted = docs.filter("doc_id < 5").select("doc_id")
    whole = sorted(score_perplexity(docs, trusted).collect(), key=str)
    monkeypatch.setattr(ngram_quality, "SHARD_GRAMS", 400)
    monkeypatch.setattr(ngram_quality, "CHARS_AT_ONCE", 100)
    parts = sorted(score_perplexity(docs, trusted).collect(), key=str)
    assert len(whole) == len(parts) == 11
    for a, b in zip(whole, parts, strict=True):
        assert (a["doc_id"], a["kept"]) == (b["doc_id"], b["kept"])
        assert (a["perplexity"] or 0) == pytest.approx(b["perplexity"] or 0, rel=1e-5)


def test_chances_after_a_context_follow_the_counts(spark):
    rows = [("a" * 9 + "b", True), ("aaac", False)]
    texts = spark.createDataFrame(rows, "text string, trusted boolean")
    table = {r["gram"]: r for r in probabilities(gram_counts(texts)).collect()}

    def chance(gram: str) -> float:
        return table[next(grams(gram))[-1]]["p"]

    seen = chance("aaaa"), chance("aaab")
    assert seen[0] > seen[1] > chance("aaac") > 0
    assert sum(seen) + chance("aaac") <= 1


def test_shuffled_and_repeated_words_are_not_kept(spark):
    rng = random.Random(3)
    follow = {k: [rng.randrange(300) for _ in range(3)] for k in range(300)}

    def chain(seed):
        rng, k, out = random.Random(seed), seed % 300, []
        for _ in range(300):
            k = rng.choice(follow[k])
            out.append(f"w{k}")
        return out

    good = [chain(k) for k in range(60)]
    shuffled = [rng.sample(words, len(words)) for words in good[50:]]
    repeated = [[words[5]] * 300 for words in good[50:]]
    docs = documents(spark, [" ".join(words) for words in good + shuffled + repeated])
    rows = score_perplexity(docs, docs.filter("doc_id <= 50").select("doc_id")).collect()
    kept = {r["doc_id"] for r in rows if r["kept"]}
    assert len(rows) == 80 and len(kept & set(range(1, 61))) >= 58 and not kept & set(range(61, 81))


def test_each_shard_is_used_before_the_next_is_fetched(spark, monkeypatch):
    steps = []
    fetch, store = type(spark.range(1)).toArrow, ngram_quality.stored
    monkeypatch.setattr(type(spark.range(1)), "toArrow", lambda df: steps.append("fetch") or fetch(df))
    monkeypatch.setattr(ngram_quality, "stored", lambda df, name: steps.append("write") or store(df, name))
    monkeypatch.setattr(ngram_quality, "SHARD_GRAMS", 2)
    table = spark.range(5).selectExpr("id as gram", "0.5D as p", "0.5D as p_new")
    docs = spark.createDataFrame([(1, 1, "en", 1, "a")], "doc_id int, copy int, lang string, n_chars int, text string")
    assert ngram_quality.surprise(docs, table).count() == 1
    assert steps == ["fetch", "write"] * 3


def test_word_model_stores_less_than_the_words_it_counts(spark, monkeypatch):
    stored, sizes = word_order.stored, []

    def counted(df, name):
        found = stored(df, name)
        sizes.append(found.count())
        return found

    monkeypatch.setattr(word_order, "stored", counted)
    texts = [" ".join(prose(k, 1000, vocabulary=500)) for k in range(40)]
    docs = documents(spark, texts)
    rows = score_perplexity(docs, docs.select("doc_id")).collect()
    assert len(rows) == 40 and sizes and sum(sizes) < 40 * 1000 / 10
