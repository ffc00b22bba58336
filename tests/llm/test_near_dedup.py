"""Near-duplicate groups against all pairs compared one by one, on made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpus import documents, prose
from storepulse.llm.near_dedup import BLOCK_BYTES, clusters, find_groups, keep_one_of_each, word_hashes


def varied(words, changes, seed):
    words, rng = list(words), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def made_up_texts():
    texts = [None, "", " \n", "Alpha beta", "alpha  BETA", "alpha", "ÄB äb c d", "äb äb c d"]
    for seed in range(12):
        words = prose(seed, 40 + 60 * (seed % 4))
        texts += [" ".join(words), " ".join(words).upper(), "\t".join(words)]
        texts += [varied(words, n, 100 * seed + n) for n in (1, 2, 3, 5, 9)]
    chain = prose(77, 200)  # each link is close to the next one, the ends are not
    for k in range(12):
        texts.append(" ".join(chain))
        chain = chain[:-5] + prose(900 + k, 5)
        random.Random(k).shuffle(texts)
    return texts


def all_pairs(texts, size, percent):
    def shingles(text):
        words = (text or "").encode().lower().split()
        step = min(size, len(words))
        return {tuple(words[i : i + step]) for i in range(len(words) - step + 1)} if words else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {k + 1: (len(s), root[k] + 1, root[k] == k) for k, s in enumerate(sets)}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_groups_match_all_pairs(spark, size, percent):
    texts = made_up_texts()
    found = find_groups(documents(spark, texts), size, percent).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == all_pairs(texts, size, percent)
    assert len(found) == len(texts)


def test_an_empty_table_and_texts_without_words(spark):
    docs = documents(spark, [None, "", None])
    assert find_groups(docs.limit(0)).count() == 0
    assert {tuple(r) for r in find_groups(docs).collect()} == {(k, 0, k, True) for k in (1, 2, 3)}


def test_close_pairs_meet_where_every_bucket_is_crowded_with_unlike_sets(spark):
    """Few values for each collection put about a hundred unlike sets into every bucket."""
    rng, rows = random.Random(5), []
    for pair in range(800):
        marks = [rng.randrange(256) for _ in range(36)]
        crowd = [rng.randrange(4) for _ in range(12)]
        for member in (0, 1):
            own_marks = [m if rng.random() < 0.9 else rng.randrange(256) for m in marks]
            own_crowd = [c if rng.random() < 0.7 else rng.randrange(4) for c in crowd]
            number = rng.randrange(10**9) * 1600 + 2 * pair + member
            rows.append((number, bytearray(own_marks), own_crowd))
    sets = spark.createDataFrame(rows, "set bigint, minhashes binary, collections array<bigint>")
    root = {r["node"]: r["root"] for r in clusters(sets).collect()}
    root |= {r: r for r in root.values()}
    found = [root.get(a[0], a[0]) == root.get(b[0], b[0]) for a, b in zip(rows[::2], rows[1::2])]
    assert sum(found) >= 799
    assert len(set(root.values())) >= 790


def test_equal_words_have_equal_hashes_across_blocks():
    rng = random.Random(2)
    words = [f"{rng.choice(['', 'é', 'long' * 9])}{rng.randrange(400)}".encode() for _ in range(150_000)]
    words[70_000] = b"x" * (2 * BLOCK_BYTES)
    hashes = word_hashes(b" \t" + b"\n ".join(words)).tolist()
    assert len(hashes) == len(words) and word_hashes(b" \n").size == word_hashes(b"").size == 0
    of_word = dict(zip(words, hashes))
    assert [of_word[w] for w in words] == hashes and len(set(hashes)) == len(of_word)


def test_of_rows_with_one_id_only_copies_go(spark):
    first, other = " ".join(prose(1, 50)), " ".join(prose(2, 50))
    docs = documents(spark, [first, first + " end", other, None])
    docs = docs.withColumn("doc_id", F.element_at(F.array(*map(F.lit, [0, 2, 2, 4])), docs.doc_id.cast("int")))
    # the second text is a copy of the first one, the third is its id's own
    left = keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"], r["row"]) for r in left.collect()) == [(0, 0), (2, 2), (4, 3)]
    assert keep_one_of_each(docs.limit(0)).count() == 0
