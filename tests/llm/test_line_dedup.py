"""Removal of repeated passages against a plain loop over documents in order."""

from __future__ import annotations

import random
import re

from corpus import documents
from storepulse.llm.line_dedup import BLANKS, dedup_lines

PASSAGE = ["shared one", "shared two", "shared three", "shared four"]
TEXTS = [
    "\n".join(["start", *PASSAGE, "end"]), None, "", "a\nb", "\n".join(PASSAGE),
    "\n\n" + "\n".join(PASSAGE[1:]) + "\n\nown", "x\n\nshared one \n\nshared two\t\n\nshared three\n\ny",
    "r\ns\nt\nr\ns\nt\nr\ns\nt", "q\nq\nq\nq\nq", "\n".join(["start", *PASSAGE, "end"]),
    "shared two\nshared one\nshared three", " \n \n",
]


def in_order(texts):
    seen, out = set(), {}
    for k, text in enumerate(texts):
        if text is None:
            out[k + 1] = (None, 0)
            continue
        lines = re.split(r"\n(?=[^\n]*[^\x20\x09-\x0D])", text)
        bare, gone = [x.rstrip(BLANKS) for x in lines], set()
        for i in range(len(bare) - 2):
            window = tuple(bare[i : i + 3])
            if i == 0 and not bare[0]:
                continue
            if window in seen:
                gone |= {i, i + 1, i + 2}
            seen.add(window)
        out[k + 1] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    return out


def test_matches_a_loop_in_document_order(spark):
    rng = random.Random(4)
    many = ["\n".join(rng.choices("abcd", k=rng.randrange(12))) for _ in range(60)]
    docs = documents(spark, TEXTS + many)
    found = dedup_lines(docs)
    assert found.columns == [*docs.columns, "n_removed_lines"]
    got = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in found.collect()}
    assert got == in_order(TEXTS + many)


def test_rows_equal_in_id_and_text_both_stay(spark):
    docs = documents(spark, ["\n".join(PASSAGE)])
    assert [r["text"] for r in dedup_lines(docs.union(docs)).collect()] == ["\n".join(PASSAGE)] * 2
    assert dedup_lines(docs.limit(0)).count() == 0


def test_passages_inside_a_paragraph_go(spark):
    passage = "The shop opens at nine. Is it far?  It is not (really.) Bread costs little !"
    texts = [
        f"Own start of one. {passage} Own end.",
        f"Another start. {passage} Another end.\nLast line",
        f"Third start.\n{passage}\nThird end.  Two blanks stay.",
        "By J. R. R. Smith, e.g. here",
        "Of J. R. R. Jones, e.g. there",
        passage.replace(" Is", "\nIs"),
    ]
    got = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in dedup_lines(documents(spark, texts)).collect()}
    assert got == {
        1: (texts[0], 0),
        2: ("Another start. Another end.\nLast line", 4),
        3: ("Third start.\nThird end.  Two blanks stay.", 4),
        4: (texts[3], 0),
        5: (texts[4], 0),
        6: ("", 4),
    }


def test_a_few_short_sentences_are_no_passage(spark):
    long = "This sentence is long enough to tell one text from all others."
    texts = ["Yes. No. Maybe.", "So? Yes. No. Maybe.", "Yes.\nNo.\nMaybe.", "Oh.\nYes.\nNo.\nMaybe.",
             f"One. {long} Yes. No. Maybe. {long}", f"Two. {long} Yes. No. Maybe. {long}"]
    got = {r["doc_id"]: r["text"] for r in dedup_lines(documents(spark, texts)).collect()}
    # lines of their own count however short they are, and so do short sentences among long ones
    assert got == {1: texts[0], 2: texts[1], 3: texts[2], 4: "Oh.", 5: texts[4], 6: "Two."}
