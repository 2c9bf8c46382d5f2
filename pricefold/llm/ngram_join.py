"""Documents whose sets of word n-grams are nearly equal, found by an exact join.

The n-grams of all texts have one common order, rare ones first. Two sets that
overlap enough share an n-gram among the first few of each (the prefix), so texts
meet only there. Pairs are dropped, without any loss, when their sizes differ too
much (length filter), when too little follows the n-gram they met at (positional
filter), or when the sets differ in too many places (suffix filter: the n-grams are
cut into ranges, and each range with an odd number in one set and an even number in
the other holds at least one difference). Coarse ranges serve while texts are
matched and fine ones for the pairs found. What is left is compared once, in full.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.pairs import RANGES_ALLOW, head_links, odd_ranges, open_groups, pairs_between_classes, promising_pairs, with_texts
from pricefold.llm.tables import read_table
from pricefold.llm.words import IS_TOKEN, shingles, text_slices, word_hashes
from pricefold.operators.graphs import connected_components
from pricefold.workspace import stored

#: N-grams are ordered by how often those of their slot occur, then by hash.
ORDER_SLOTS = 1 << 17
SIGNATURE = "doc_id long, n_shingles long, digest binary, prefix array<long>, coarse array<long>, fine binary"


def ngram_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct n-grams."""
    for data, offsets in text_slices(texts):
        found, owner = shingles(*word_hashes(data, offsets, IS_TOKEN), width)
        ends = np.searchsorted(owner, np.arange(len(offsets)))
        for start, end in zip(ends[:-1], ends[1:], strict=True):
            yield np.unique(found[start:end])


def slot_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How often the n-grams of each slot occur in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(ORDER_SLOTS, np.int64)
        for batch in batches:
            for data, offsets in text_slices(batch.column(0)):
                found, _ = shingles(*word_hashes(data, offsets, IS_TOKEN), width)
                slots += np.bincount((found % ORDER_SLOTS).astype(np.int64), minlength=ORDER_SLOTS)
        used = np.flatnonzero(slots)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(slots[used])], ["slot", "n"])

    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    slots = np.zeros(ORDER_SLOTS, np.int64)
    slots[rows["slot"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return slots


def signatures(docs: DataFrame, slots: np.ndarray, width: int, percent: int) -> DataFrame:
    """Size, digest, prefix (rarest first) and ranges with odd numbers of each text's set."""
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, prefixes, coarse, fine = [], [], [], [], []
            for own in ngram_sets(batch.column(1), width):
                n = len(own)
                order = np.lexsort((own, shared.value[(own % ORDER_SLOTS).astype(np.int64)]))
                ranges = odd_ranges(own, 64)
                sizes.append(n)
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                prefixes.append(own[order[: n + (-n * percent // 100) + 1 if n else 0]].view(np.int64))
                coarse.append(ranges[0])
                fine.append(ranges[1])
            longs = pa.list_(pa.int64())
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(prefixes, longs), pa.array(coarse, longs), pa.array(fine, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "digest", "prefix", "coarse", "fine"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNATURE)


def length_and_position(percent: int) -> str:
    """What two sets that share an n-gram at ``rank`` (from 0) in their order must meet if ``percent`` of their union is shared."""
    least, most = "least(x.n_shingles, y.n_shingles)", "greatest(x.n_shingles, y.n_shingles)"
    left = "least(x.n_shingles - x.rank, y.n_shingles - y.rank)"
    return f"100 * {least} >= {percent} * {most} AND {100 + percent} * {left} >= {percent} * (x.n_shingles + y.n_shingles)"


def verified_pairs(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` that share ``percent`` of the union of their sets or more, as ``src, dst``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for left, right in zip(ngram_sets(batch.column(2), width), ngram_sets(batch.column(3), width), strict=True):
                both = len(np.intersect1d(left, right, assume_unique=True))
                alike.append(100 * both >= percent * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["src", "dst"]).filter(pa.array(alike, pa.bool_()))

    return with_texts(docs, pairs).mapInArrow(verify, "src long, dst long")


def ngram_components(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id, n_shingles, component_id``: one row for each document.

    Words are what white space parts, with A-Z in lower case. A document's set
    holds its distinct runs of ``width`` words, or all its words as one if they are
    fewer. Two documents are linked if their sets share ``percent`` (1 to 100) or
    more of their union; ``component_id`` is the smallest ``doc_id`` reached by
    links. Documents without words, null texts included, have an empty set and stay
    alone. Rows without an id have no component. Rows that repeat an id are judged
    by their own texts, and links of any lead to all. Other columns are ignored;
    an empty table gives no rows.
    """
    signed = stored(signatures(docs, slot_frequencies(docs, width), width, percent), "ngram-sets")
    known = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets are linked through the smallest id that has them and compared with others once.
    copies = stored(known.groupBy("digest").agg(F.min("doc_id").alias("original")), "copies")
    distinct = known.join(copies, [known.digest == copies.digest, known.doc_id == copies.original], "left_semi").dropDuplicates(["digest"])
    # Sets that share enough differ in no more members than this; the last digit is for rounding.
    slack = F.col("n_shingles") * (100 - percent) / (100 + percent) + 1e-6
    distinct = stored(distinct.withColumn("slack", slack), "distinct-sets")
    # The head of an n-gram's group has the fewest that are rarer: in a family of edited copies, the original.
    places = distinct.select("doc_id", "n_shingles", F.posexplode("prefix").alias("rank", "group"))
    filters = f"{length_and_position(percent)} AND {RANGES_ALLOW}"
    members, met, links = head_links(distinct, places, filters, lambda pairs: verified_pairs(docs, pairs, width, percent))
    rest = pairs_between_classes(open_groups(members, links), filters).join(met, ["a", "b"], "left_anti")
    links = links.unionByName(verified_pairs(docs, stored(promising_pairs(distinct, rest), "candidates"), width, percent))
    repeated = known.join(copies, "digest").where("doc_id <> original").select(F.col("doc_id").alias("src"), F.col("original").alias("dst"))
    classes = stored(connected_components(links.unionByName(repeated)), "classes")
    found = signed.select("doc_id", "n_shingles").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word sequences."""
    return ngram_components(read_table(spark, data_dir, "documents"))
