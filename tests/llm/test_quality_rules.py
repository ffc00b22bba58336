"""Text measures against a plain Python count, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter

from corpus import documents, prose
from storepulse.llm.quality_rules import score_quality

PASSAGE = " ".join(prose(1, 12))
TEXTS = [
    None, "", " \t\n ", "one", "the cat #1 & dog|<b>",
    "line a\nline a\n\nline a\n b \n b ",
    " ".join(prose(2, 60)), f"{PASSAGE} x {PASSAGE}", f"{PASSAGE} {PASSAGE} {PASSAGE}",
    "a " * 40, "the of and " + " ".join(prose(3, 19)), "Übung ß 😀 $5 %\x0bpage\x0cend\r\nnext",
    "the and of " + " ".join(w.strip("w") + "abc" for w in prose(4, 30)),
]


def counted(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_match_a_plain_count(spark):
    rows = {r["doc_id"]: r for r in score_quality(documents(spark, TEXTS)).collect()}
    assert len(rows) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        r, want = rows[k + 1], counted(text)
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == want, text
        failed = want[0] < 20 or 100 * want[4] > 30 * want[0]
        assert r["base_failed"] == failed and not (failed and r["kept"])
    assert rows[13]["kept"]


def test_repeated_rows_and_an_empty_table(spark):
    docs = documents(spark, TEXTS)
    assert score_quality(docs.union(docs)).count() == 2 * len(TEXTS)
    assert score_quality(docs.limit(0)).count() == 0


def test_stop_words_are_asked_for_where_there_is_a_list(spark):
    russian = "Утром в нашем городе открывается небольшой магазин и люди покупают там свежий хлеб молоко сыр яблоки а также чай для дома"
    unlisted = " ".join(w.strip("w") + "abc" for w in prose(4, 30))
    docs = documents(spark, [russian, russian, unlisted], langs=["ru", None, "en"])
    rows = {r["doc_id"]: r for r in score_quality(docs).collect()}
    assert rows[1]["kept"] and rows[2]["kept"] and rows[3]["failed_rules"] == ["stop_word_share"]
