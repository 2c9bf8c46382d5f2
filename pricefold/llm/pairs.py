"""How joins of similar texts find the pairs that are worth comparing.

Texts that could be alike meet in groups of any size, so the pairs of a group are
never listed as such. First every text meets the head of its group, which joins most
families. Then only texts that are still in different classes are paired, and a large
class is never paired with itself.

Hashes are also cut into equal ranges. A range that holds an odd number of one set's
members and an even number of the other's holds at least one difference between them,
so two sets differ in no fewer members than in such ranges. Coarse ranges serve while
texts meet, fine ones for the pairs found. Neither loses a pair that is alike.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.operators.graphs import connected_components
from pricefold.workspace import stored

COARSE_RANGES = 512
TEXT_SLOTS = 1 << 18
#: Two texts ``x`` and ``y`` can't be alike if more ranges differ than their ``slack`` allows.
RANGES_ALLOW = " + ".join(f"bit_count(x.coarse[{i}] ^ y.coarse[{i}])" for i in range(COARSE_RANGES // 64)) + " <= x.slack + y.slack"


def _merged(odd: np.ndarray, n: int) -> np.ndarray:
    """The same for ``n`` wider ranges."""
    return np.bitwise_xor.reduce(odd.reshape(n, -1), axis=1)


def odd_ranges(members: np.ndarray, hash_bits: int) -> tuple[np.ndarray, bytes]:
    """Which ranges hold an odd number of ``members``: coarse ranges in 64-bit numbers, fine ones in bytes.

    There are at least four fine ranges for each member.
    """
    bits = max(COARSE_RANGES, 4 * len(members) - 1).bit_length()
    odd = (np.bincount((members >> np.uint64(hash_bits - bits)).astype(np.int64), minlength=1 << bits) & 1).astype(np.uint8)
    return np.packbits(_merged(odd, COARSE_RANGES)).view(np.int64), np.packbits(odd).tobytes()


def promising_pairs(signed: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` whose fine ranges differ in no more places than the slack of both in ``signed`` allows."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for slack, *sets in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4), strict=True):
                odd = [np.unpackbits(np.frombuffer(s.as_buffer(), np.uint8)) for s in sets]
                n = min(map(len, odd))
                kept.append((_merged(odd[0], n) != _merged(odd[1], n)).sum() <= slack)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    def side(name: str) -> DataFrame:
        return signed.selectExpr(f"doc_id AS {name}", f"slack AS slack_{name}", f"fine AS fine_{name}")

    rows = pairs.join(side("a"), "a").join(side("b"), "b").selectExpr("a", "b", "slack_a + slack_b AS slack", "fine_a", "fine_b")
    return rows.mapInArrow(compare, "a long, b long").distinct()


def with_texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs(a, b)`` of ids -> ``a, b, text_a, text_b``."""
    # Only texts that some pair may need are moved; the table of their slots has a bounded size.
    slot = F.pmod(F.xxhash64("id"), F.lit(TEXT_SLOTS))
    ends = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
    needed = ends.select(slot.alias("slot")).distinct()
    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), "text")
    texts = texts.join(F.broadcast(needed), slot == F.col("slot"), "left_semi")
    one = pairs.join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
    return one.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a").select("a", "b", "text_a", "text_b")


def head_links(signed: DataFrame, places: DataFrame, condition: str, verified: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compare each text with the heads of its groups: (members of groups, pairs met, links found).

    ``signed(doc_id, slack, coarse, fine)`` has a row for each text and
    ``places(group, doc_id, rank, ...)`` one for each group that it is in; the head of a
    group has the smallest ``rank``. ``condition`` compares two members, ``x`` and
    ``y``. ``verified`` keeps the pairs ``(a, b)`` that are alike, as ``(src, dst)``.
    """
    heads = places.groupBy("group").agg(F.count("*").alias("n"), F.min(F.struct("rank", "doc_id")).alias("head")).where("n > 1")
    heads = stored(heads.select("group", F.col("head.doc_id").alias("head")), "heads")
    members = stored(places.join(heads, "group"), "places").join(signed.select("doc_id", "slack", "coarse"), "doc_id")
    members = stored(members, "members")
    met = members.alias("x").join(members.where("doc_id = head").alias("y"), F.expr(f"x.group = y.group AND x.doc_id <> y.doc_id AND {condition}"))
    met = stored(met.selectExpr("least(x.doc_id, y.doc_id) AS a", "greatest(x.doc_id, y.doc_id) AS b").distinct(), "met-heads")
    return members, met, stored(verified(stored(promising_pairs(signed, met), "candidates")), "links")


def open_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """The ``members`` of groups whose texts are not in one class yet, with their ``class_id`` and the group's largest, ``main``."""
    classes = connected_components(links).withColumnRenamed("node", "doc_id")
    named = members.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("component", "doc_id")).drop("component")
    named = stored(named, "members")
    sizes = named.groupBy("group", "class_id").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("group").agg(F.max(F.struct("n", "class_id")).alias("largest"), F.count("*").alias("classes")).where("classes > 1")
    return stored(named.join(stored(largest.select("group", F.col("largest.class_id").alias("main")), "open-groups"), "group"), "open-members")


def pairs_between_classes(open_: DataFrame, condition: str) -> DataFrame:
    """Pairs ``(a, b)`` of members of open groups that differ in class and meet ``condition``.

    In each group only texts outside its largest class are compared with the others.
    """
    once = "x.group = y.group AND x.class_id <> y.class_id AND (y.class_id = y.main OR x.doc_id < y.doc_id)"
    met = open_.where("class_id <> main").alias("x").join(open_.alias("y"), F.expr(f"{once} AND {condition}"))
    return met.selectExpr("least(x.doc_id, y.doc_id) AS a", "greatest(x.doc_id, y.doc_id) AS b").distinct()
