"""Places of licence phrases against a plain search, and notices with changed words."""

from __future__ import annotations

import re

from corpus import documents
from storepulse.llm.license_scan import NOTICES, find_notices

GRANT = next(n.text for n in NOTICES if n.text.startswith("permission is hereby"))
TEXTS = [
    None, "", "mit license", "Under the MIT-License, under the\nMIT license.", "CC BY-NC cc by nc nc",
    "Apache License, Version 2.0 and apache license version 3", "under the é mit license",
    GRANT.upper(), GRANT.replace("charge", "any charge at all"), GRANT[:40], "cc by nc " * 50,
]


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for notice in NOTICES:
        phrase = notice.text.split()
        if notice.phrase:
            found += [(notice.label, i) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    return len(words), sorted(found)


def test_phrases_are_found_word_for_word(spark):
    docs = documents(spark, TEXTS)
    rows = {r["doc_id"]: r for r in find_notices(docs).collect()}
    assert len(rows) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        got = sorted((m["label"], m["first_word"]) for m in rows[k + 1]["matches"] if m["phrase"])
        assert (rows[k + 1]["n_words"], got) == places(text), text
    assert [m["label"] for m in rows[8]["matches"]] == ["mit"] and rows[8]["matches"][0]["score"] == 1
    assert [m["label"] for m in rows[9]["matches"]] == ["mit"] and rows[9]["matches"][0]["score"] < 1
    assert rows[10]["matches"] == []
    assert find_notices(docs.limit(0)).count() == 0


def test_file_headers_of_the_gpl(spark):
    header = """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    only = "GNU General Public License as published by the Free Software Foundation; version 2 of the License."
    texts = [header, header.replace("version 3", "version 2"), only, header.replace("GNU", "GNU Lesser")]
    rows = {r["doc_id"]: r["matches"] for r in find_notices(documents(spark, texts)).collect()}
    labels = [[m["label"] for m in rows[k]] for k in range(1, 5)]
    assert labels == [["gpl-3"], ["gpl-2"], ["gpl-2"], []]


def test_a_repeated_phrase_is_no_notice(spark):
    texts = ["to any person " * 30, "to any person " * 30 + GRANT]
    rows = {r["doc_id"]: r["matches"] for r in find_notices(documents(spark, texts)).collect()}
    assert rows[1] == [] and [m["label"] for m in rows[2]] == ["mit"]
