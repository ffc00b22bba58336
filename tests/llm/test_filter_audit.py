"""Every order of the filters against running them one after another."""

from __future__ import annotations

import math
import random
from itertools import permutations

from corpus import documents
from storepulse.llm.filter_audit import TEXT_FILTERS, audit_orders, neighbour_swaps, text_masks


def test_neighbour_swaps_meet_every_order():
    for n in range(1, 7):
        order, met = list(range(n)), {tuple(range(n))}
        for k in neighbour_swaps(n):
            order[k], order[k + 1] = order[k + 1], order[k]
            met.add(tuple(order))
        assert len(met) == math.factorial(n) and len(list(neighbour_swaps(n))) == len(met) - 1


def test_every_order_matches_filtering_in_turn(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice("xyy"), rng.randrange(16) & rng.randrange(16), rng.choice([True, False, None]),
         rng.random() < 0.1, "extra")
        for _ in range(300)
    ]
    table = spark.createDataFrame(rows, "part string, mask int, good boolean, toxic boolean, n string")
    found = {(r.part, r.filter_order, r.step): r for r in audit_orders(table, "PQRS").collect()}
    assert len(found) == 2 * 24 * 4
    shapley = {}
    for part in "xy":
        own = [r for r in rows if r[0] == part]
        for order in map("".join, permutations("PQRS")):
            left = own
            for step, name in enumerate(order, 1):
                bit = 1 << "PQRS".index(name)
                gone = [r for r in left if r[1] & bit]
                left = [r for r in left if not r[1] & bit]
                row = found[part, order, step]
                assert (row.kept, row.removed) == (len(left), len(gone))
                assert row.removed + row.redundant == sum(bool(r[1] & bit) for r in own)
                assert row.unique_fails == sum(r[1] == bit for r in own)
                assert row.good_lost == sum(r[2] is True for r in gone)
                assert row.toxic_lost == sum(r[3] for r in gone)
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found.values())


def test_failures_of_texts(spark):
    many = " ".join(f"w{n}" for n in range(200))
    texts = [
        many, many, many + "\n", None, "", "word " * 200, "A" + many, "AB " * 40 + many,
        many + " 5%", many[:-5], "W " * 300_000 + "$",
    ]
    docs = documents(spark, texts, langs=["en", "de", None, *["en"] * 8])
    masks = {r.id: (r.part, r.mask) for r in text_masks(docs, TEXT_FILTERS, copies="E").collect()}
    assert masks == {
        1: ("en", 0), 2: ("de", 16), 3: ("", 0), 4: ("en", 1), 5: ("en", 17), 6: ("en", 2),
        7: ("en", 0), 8: ("en", 4), 9: ("en", 8), 10: ("en", 1), 11: ("en", 2 + 4 + 8),
    }


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = documents(spark, ["same", "same"])
    same_ids = docs.withColumn("doc_id", docs.doc_id * 0)
    no_ids = same_ids.selectExpr("cast(null AS bigint) AS doc_id", "text", "lang")
    both = same_ids.select("doc_id", "text", "lang").union(no_ids)

    def masks(rows):
        return sorted(r.mask for r in text_masks(rows, {"A": "false"}, copies="B").collect())

    assert masks(same_ids) == masks(no_ids) == [0, 0] and masks(both) == [0, 0, 2, 2]
    assert audit_orders(text_masks(docs.limit(0), TEXT_FILTERS, copies="E").selectExpr(
        "*", "true AS good", "true AS toxic"), "ABCDE").count() == 0
