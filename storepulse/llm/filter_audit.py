"""How text filters overlap, in every order in which they could run.

A filter that runs late removes less than it would alone, since earlier ones took documents that it
fails too. The audit gives, for each part of the corpus and each order of the filters, what every step
removes, what it would have removed, and what it costs in good documents.

Spark reduces the corpus to one count for each part and set of failed filters. These few counts make a
decision diagram with one level for each filter: a node passes its documents on by whether they fail the
level's filter, and knows how many there are. Swapping two neighbouring levels gives the diagram of
another order; the path on which every filter is passed then reads as that order's steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import stored, words

MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


class Diagram:
    """Nodes with the weights of their documents (all, good, toxic). Equal nodes are one node."""

    def __init__(self) -> None:
        self.nodes: list[tuple] = []
        self._numbers: dict[tuple, int] = {}

    def _number(self, node: tuple) -> int:
        if node not in self._numbers:
            self._numbers[node] = len(self.nodes)
            self.nodes.append(node)
        return self._numbers[node]

    def join(self, passed: int, failed: int) -> int:
        """The node above two others."""
        both = zip(self.nodes[passed][0], self.nodes[failed][0])
        return self._number((tuple(a + b for a, b in both), passed, failed))

    def build(self, weights: dict[int, tuple], levels: int, mask: int = 0, level: int = 0) -> int:
        """The diagram of ``weights`` by failure mask; bit n stands for the filter of level n."""
        if level == levels:
            return self._number((weights.get(mask, (0, 0, 0)),))
        passed, failed = (
            self.build(weights, levels, mask | bit << level, level + 1) for bit in (0, 1)
        )
        return self.join(passed, failed)

    def swap(self, node: int, level: int) -> int:
        """``node`` with the filters of ``level`` and the next one exchanged."""
        _, passed, failed = self.nodes[node]
        if level:
            return self.join(self.swap(passed, level - 1), self.swap(failed, level - 1))
        (_, pass_pass, pass_fail), (_, fail_pass, fail_fail) = self.nodes[passed], self.nodes[failed]
        return self.join(self.join(pass_pass, fail_pass), self.join(pass_fail, fail_fail))

    def steps(self, node: int) -> Iterator[tuple[tuple, tuple]]:
        """Weights kept and removed by each level on the path that passes every filter."""
        while len(self.nodes[node]) > 1:
            _, node, failed = self.nodes[node]
            yield self.nodes[node][0], self.nodes[failed][0]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Positions at which to swap neighbours, one after another, to meet every order of n items."""
    inner, at_front = neighbour_swaps(n - 1) if n > 2 else iter(()), False
    while n > 1:
        yield from range(n - 1) if at_front else reversed(range(n - 1))
        at_front = not at_front
        position = next(inner, None)
        if position is None:
            return
        yield position + at_front


def _orders(weights: dict[int, tuple], names: str) -> Iterator[tuple[str, list]]:
    diagram, order = Diagram(), list(names)
    node = diagram.build(weights, len(names))
    yield names, list(diagram.steps(node))
    for position in neighbour_swaps(len(names)):
        node = diagram.swap(node, position)
        order[position : position + 2] = reversed(order[position : position + 2])
        yield "".join(order), list(diagram.steps(node))


def audit_part(counts: pd.DataFrame, names: str) -> pd.DataFrame:
    """All orders and steps of one part from its counts by failure mask."""
    weights = {row.mask: (row.n, row.n_good, row.n_toxic) for row in counts.itertuples()}
    orders = list(_orders(weights, names))
    alone, only, shapley = {}, {}, dict.fromkeys(names, 0)
    for order, steps in orders:
        alone[order[0]] = steps[0][1][0]  # the first filter removes all that fail it
        only[order[-1]] = steps[-1][1][0]  # the last one those that fail no other
        for name, (_, removed) in zip(order, steps):
            shapley[name] += removed[0]
    rows = [
        (counts["part"].iloc[0], order, step + 1, kept[0], removed[0], alone[name] - removed[0],
         only[name], removed[1], removed[2], shapley[name])
        for order, steps in orders
        for step, (name, (kept, removed)) in enumerate(zip(order, steps))
    ]
    return pd.DataFrame(rows, columns=["part", "filter_order", "step", *MEASURES])


def audit_orders(masks: DataFrame, names: str) -> DataFrame:
    """One row for each part, order of the filters and step.

    ``masks`` has one row a document: ``part``, ``mask`` (bit n is set if it fails the filter that letter n
    of ``names`` stands for), and ``good`` and ``toxic`` (true, else anything). Every part that has a
    document gets all n! orders of its n filters. An empty table gives no rows.
    """
    counts = masks.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("good").alias("n_good"),
        F.count_if("toxic").alias("n_toxic"),
    )
    schema = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES)
    return counts.groupBy("part").applyInPandas(lambda part: audit_part(part, names), schema)


def text_masks(
    docs: DataFrame,
    filters: dict[str, str],
    copies: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "lang",
) -> DataFrame:
    """Failure mask of every document: ``id``, ``part`` (NULL: empty) and ``mask``.

    ``filters`` gives each letter its failure condition, in SQL, over ``text``, the whole text (NULL: empty), and
    ``words``. The letter ``copies`` comes last and fails every document whose text one with a smaller id
    has. Rows of one id are no copies of each other; rows without an id come after all others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        text.alias("text"),
        words(text).alias("words"),
    )
    failed = sum(
        (F.when(F.expr(condition), 1 << n).otherwise(0) for n, condition in enumerate(filters.values())),
        F.lit(0),
    )
    rows = stored(
        texts.select("id", "part", failed.alias("mask"), F.sha2("text", 256).alias("digest")),
        "filter-masks",
    )
    # The first id of each text is found with partial sums in each task, so that copies in any number
    # make no large group; joining by text and id spreads them as well.
    first = rows.groupBy("digest").agg(F.min("id").alias("first_id"))
    first = first.withColumnRenamed("digest", "first_digest")
    same = (F.col("digest") == F.col("first_digest")) & F.col("id").eqNullSafe(F.col("first_id"))
    copied = F.when(F.col("first_digest").isNull(), 1 << len(filters)).otherwise(0)
    return rows.join(first, same, "left").select(
        "id", "part", F.col("mask").bitwiseOR(copied).alias("mask")
    )


#: Signs of markup, code and tables.
SYMBOLS = r"[#$%&*|]"

#: Failure conditions: short, repetitive, shouting, with symbols.
TEXT_FILTERS = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * (length(text) - length(regexp_replace(text, '[A-Z]+', ''))) > 3L * length(text)",
    "D": f"text rlike '{SYMBOLS}'",
}
