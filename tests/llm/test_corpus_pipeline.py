"""The corpus pipeline: what each stage removes, and that clean documents come through."""

from __future__ import annotations

import os

import corpus_pipeline
from corpus import documents, prose

# The password is made up.
LETTERS = str.maketrans("w0123456789", "pabcdefghij")


def english(seed, n=60):
    return " ".join(prose(seed, n)).translate(LETTERS)


def test_stages_on_made_up_documents(spark):
    passage = "\n".join(english(k, 20) for k in range(3))
    texts = [english(10), english(11), english(10) + " end", None, "12 34", passage,
             passage, english(12) + "\n" + passage, english(13) + " password=madeup12345"]
    docs = documents(spark, texts)
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns, name
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(left["language"]) == {1, 2, 3, 6, 7, 8, 9}
    assert set(left["line dedup"]) == {1, 2, 3, 6, 8, 9}
    assert left["line dedup"][8] == english(12)
    assert set(left["near dedup"]) == {1, 2, 6, 8, 9}
    assert left["secrets"][9] == english(13) + " [REDACTED]"
    assert left["secrets"][2] == texts[1]


def test_run_packs_the_documents_of_a_folder(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.columns[:3] == ["doc_id", "start", "length"] and packed.count() > 0
