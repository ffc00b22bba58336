"""Encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus import documents, prose
from storepulse.llm.bpe_codec import decode, encode
from storepulse.llm.packing import encoder, pack, token_ids
from storepulse.llm.queries import vocabulary_definition

TEXTS = [
    None, "", " ", "  two  blanks ", "It's we'll DON'T", "tab\tand\n\n\nlines \r\n", "<|endoftext|>",
    "a<|endoftext|>b", "Ünïcode straße 東京 мир 😀👍🏽", "x" * 5000, "9" * 400, "!?" * 300,
    "é   wide", " ".join(prose(5, 3000)), "antidisestablishmentarianism Zyzzyva",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    letters = "abcdeé ñ\n\t'.,<|>0 1東м😀"
    return TEXTS + ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(200)]


@pytest.fixture(scope="module")
def library(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    return {k + 1: (x, tokenizer.decode(x, skip_special_tokens=False)) for k, x in enumerate(ids)}


def test_ids_and_decoded_texts_are_the_librarys(spark, texts, library):
    definition = vocabulary_definition()
    rows = decode(encode(documents(spark, texts), definition), definition).collect()
    got = {r["doc_id"]: (np.frombuffer(r["ids"], "<u4").tolist(), r["text"]) for r in rows}
    assert got == library
    assert encode(documents(spark, texts).limit(0), definition).count() == 0


def test_packing_places_every_token_once(spark, texts, library):
    docs = documents(spark, texts)
    rows = pack(docs, vocabulary_definition(), length=64).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        assert r["doc_tokens"] == len(library[r["doc_id"]][0]) + 1
        parts[r["doc_id"]].append((r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, (ids, _) in library.items():
        assert sum((x for _, x in sorted(parts[doc_id])), []) == [*ids, 0]
    fill = {}
    for sequence, places in sequences.items():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        fill[sequence] = end
    last = max(fill)
    assert sorted(fill) == list(range(last + 1))
    assert all(n == 64 for s, n in fill.items() if s != last) and fill[last] <= 64
    assert pack(docs.limit(0), vocabulary_definition()).count() == 0


def test_packing_takes_texts_with_millions_of_blanks(spark):
    definition = vocabulary_definition()
    text = "before" + " " * 2_000_000 + "after"
    blank = encoder(definition).encode_single_token(" ")
    rows = pack(documents(spark, [text]), definition, length=1 << 20).orderBy("start").collect()
    ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in rows])
    assert encoder(definition).decode(ids[:-1].tolist()) == text and ids[-1] == 0
    assert (ids == blank).sum() == 1_999_999
    for run in (" " * 300_000, "\n" * 200_001, " \n\t" * 50_000):
        text = f"a{run}b <|endoftext|>"
        own = encoder(definition).encode(text, allowed_special="all")
        assert token_ids(text, definition).tolist() == own
