"""What each filter of a corpus removes, in every order in which they could run.

Documents are counted by part and by the set of filters that they fail. For each
part these counts form a decision diagram: a level for each filter, at each node a
branch for texts that pass and one for texts that fail, equal nodes kept once, and
counts at the leaves. The path on which everything passes shows what every step of
an order keeps and removes. Exchanging two neighbouring levels gives the diagram of
another order; a sequence of such exchanges visits all orders.
"""

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.tables import read_table

#: When a text fails: too short, repetitive, shouting, or with signs of markup and code.
TEXT_FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * (length(text) - length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))) > 10 * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
#: The name of the filter for copies of earlier texts.
COPIES = "E"
COUNTS = ["n", "good", "toxic"]


def failure_counts(docs: DataFrame, labels: DataFrame, text_filters: dict[str, str]) -> DataFrame:
    """``docs(doc_id, text, lang)`` -> ``part, failed, n, good, toxic``: texts by language and failed filters.

    Bit i of ``failed`` is the i-th text filter, an SQL condition on ``text``,
    ``n_words`` and ``n_distinct``. The next bit is set for texts equal to that of
    any smaller ``doc_id``; rows without an id are never copies, nor originals.
    ``good`` and ``toxic`` count the texts that ``labels(doc_id, quality, toxic)``
    marks with 1, in any of its rows. Null texts are empty, a null ``lang`` is ''.
    """
    bits = [f"CASE WHEN {fails} THEN {1 << i} ELSE 0 END" for i, fails in enumerate(text_filters.values())]
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.withColumn("words", words).withColumns({"n_words": F.size("words"), "n_distinct": F.size(F.array_distinct("words"))})
    judged = counted.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), F.expr(" + ".join(["0", *bits])).alias("failed"))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    marked = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])

    # Equal texts are counted together before any meet in one task, so a text may have any number of copies.
    kind = ["digest", "part", "failed", "good", "toxic"]
    by_id = marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    by_kind = by_id.groupBy(*kind).agg(
        F.sum("n").alias("n"),
        F.min(F.expr("CASE WHEN doc_id IS NOT NULL THEN struct(doc_id, n) END")).alias("first"),
        F.sum(F.expr("CASE WHEN doc_id IS NULL THEN n ELSE 0 END")).alias("without_id"),
    )
    earliest = F.expr("min(first.doc_id) OVER (PARTITION BY digest)")
    originals = F.expr("without_id + CASE WHEN first.doc_id = earliest THEN first.n ELSE 0 END")
    split = by_kind.withColumn("earliest", earliest).withColumn("originals", originals)
    copy_bit = 1 << len(text_filters)
    both = split.selectExpr("part", "good", "toxic", f"stack(2, failed, originals, failed + {copy_bit}, n - originals) AS (failed, n)")
    sums = [F.sum("n").alias("n"), F.sum(F.expr("n * good")).alias("good"), F.sum(F.expr("n * toxic")).alias("toxic")]
    return both.groupBy("part", "failed").agg(*sums)


class FailureDiagram:
    """Counts by failed filters as a decision diagram with one level for each filter.

    ``counts`` maps a bit mask of failed filters to a tuple of counts. A node is
    the pair of its branches, pass first, or such a tuple at the lowest level.
    """

    def __init__(self, n_filters: int, counts: dict[int, tuple[int, ...]], width: int):
        self.order = list(range(n_filters))
        self._known: dict[tuple, tuple] = {}
        nothing = (0,) * width
        nodes = [self._one(counts.get(mask, nothing)) for mask in range(1 << n_filters)]
        for _ in range(n_filters):  # the highest bit first, so the lowest ends on top
            half = len(nodes) // 2
            nodes = [self._one(pair) for pair in zip(nodes[:half], nodes[half:], strict=True)]
        self.root = nodes[0]
        self.total = lru_cache(maxsize=None)(self._total)

    def _one(self, node: tuple) -> tuple:
        """The one node that equals this."""
        return self._known.setdefault(node, node)

    def _total(self, node: tuple) -> tuple[int, ...]:
        if not isinstance(node[0], tuple):
            return node
        return tuple(map(sum, zip(*map(self.total, node), strict=True)))

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the one below."""

        @lru_cache(maxsize=None)
        def turned(node: tuple, above: int) -> tuple:
            passed, failed = node
            if above:
                return self._one((turned(passed, above - 1), turned(failed, above - 1)))
            return self._one((self._one((passed[0], failed[0])), self._one((passed[1], failed[1]))))

        self.root = turned(self.root, level)
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """(filter, counts kept after it, counts it removes) along the path on which everything passes."""
        node = self.root
        for tested in self.order:
            node, failed = node
            yield tested, self.total(node), self.total(failed)


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places whose exchange with the next, one after another, leads through all orders of ``n`` things."""
    if n < 2:
        return
    down, up = range(n - 2, -1, -1), range(n - 1)
    at_end = True
    for place in [*neighbour_swaps(n - 1), None]:  # the last thing wanders through each order of the others
        yield from down if at_end else up
        at_end = not at_end
        if place is not None:
            yield place + (not at_end)


def filter_interactions(counts: DataFrame, names: list[str]) -> DataFrame:
    """``counts(part, failed, n, good, toxic)`` -> one row for each part, order of the filters and step.

    ``filter_order`` joins the ``names`` (one for each bit of ``failed``) as they
    are applied; ``step`` counts from 1. ``kept`` and ``removed`` are the texts
    left by this step and taken by it, ``redundant`` those that its filter would
    take had no earlier one done so, ``unique_fails`` those that no other filter
    takes, ``good_lost`` and ``toxic_lost`` the marked ones among the removed, and
    ``shapley`` what the filter removes summed over all orders. Rows grow with the
    factorial of the number of filters. No counts give no rows.
    """

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        found = dict(zip(rows["failed"], rows[COUNTS].itertuples(index=False, name=None), strict=True))
        diagram = FailureDiagram(len(names), found, len(COUNTS))
        steps = []
        for place in [None, *neighbour_swaps(len(names))]:
            if place is not None:
                diagram.swap(place)
            order = "".join(names[i] for i in diagram.order)
            steps += [(order, step, names[i], kept[0], *lost) for step, (i, kept, lost) in enumerate(diagram.steps(), 1)]
        out = pd.DataFrame(steps, columns=["filter_order", "step", "filter", "kept", "removed", "good_lost", "toxic_lost"])
        alone = out[out["step"] == 1].groupby("filter")["removed"].first()
        last = out[out["step"] == len(names)].groupby("filter")["removed"].first()
        out["redundant"] = out["filter"].map(alone) - out["removed"]
        out["unique_fails"] = out["filter"].map(last)
        out["shapley"] = out.groupby("filter")["removed"].transform("sum")
        out["part"] = rows["part"].iloc[0]
        return out[[field.split()[0] for field in fields]]

    longs = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    fields = ["part string", "filter_order string", "step int", *(f"{name} long" for name in longs)]
    # A part has one row for each set of failed filters, however many texts it has.
    return counts.groupBy("part").applyInPandas(audit, ", ".join(fields))


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five filters interact on the documents of each language."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return filter_interactions(failure_counts(docs, labels, TEXT_FILTERS), [*TEXT_FILTERS, COPIES])
