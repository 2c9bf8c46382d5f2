"""Near-duplicate documents by consistent weighted sampling.

Texts are compared as weighted sets of five-word shingles. Each document draws
samples from its set such that two documents draw the same sample with a
probability equal to their weighted Jaccard similarity. Documents that agree on
a whole band of samples meet in a bucket; links found there are verified on the
full sets, and linked documents form classes. The text of a bucket that is most like
the rest of the corpus (of edited copies, the original) meets all others first. In buckets
whose texts are then in different classes, the closest are compared until no two
classes can be joined; only links that join classes leave a bucket.

The weight of a shingle is its count times an inverse document frequency damped
to lie between 1 and 2: passages that many documents share count less, yet one
edited sentence in a large family of copies doesn't outweigh all they share.
Document frequencies are counted over every document in a table of fixed size.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.groups import group_bounds, whole_groups
from pricefold.llm.pairs import RANGES_ALLOW, head_links, odd_ranges, open_groups, pairs_between_classes, promising_pairs, with_texts
from pricefold.llm.tables import read_table
from pricefold.llm.words import SHINGLE_BITS, counted_shingles, mixed, text_slices, word_hashes
from pricefold.operators.graphs import connected_components
from pricefold.workspace import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 12, 4
SAMPLES = BANDS * BAND_ROWS
FREQUENCY_SLOTS = 1 << 16
#: Shingles of the texts that one task compares at a time; larger buckets are dealt out in blocks.
BLOCK_SHINGLES = 1 << 21
COMPARABLE = "doc_id IS NOT NULL AND text <> ''"

# Random variates of the sampling scheme, drawn once: a shingle's hash picks one set for each sample.
_VARIATES = 1 << 16
_RANDOM = np.random.default_rng(2010)
_R = _RANDOM.gamma(2.0, 1.0, _VARIATES).astype(np.float32)
_INVERSE_R = (1 / _R).astype(np.float32)
_LN_C = np.log(_RANDOM.gamma(2.0, 1.0, _VARIATES)).astype(np.float32)
_BETA = _RANDOM.random(_VARIATES).astype(np.float32)
_MULTIPLIERS = _RANDOM.integers(1, 1 << 63, SAMPLES, np.uint64) | np.uint64(1)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts the shingles of each hash slot occur, and the number of texts with words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, texts = np.zeros(FREQUENCY_SLOTS + 1, np.int64), 0
        for batch in batches:
            for data, offsets in text_slices(batch.column(0)):
                words, bounds = word_hashes(data, offsets)
                _, found, _ = counted_shingles(words, bounds, SHINGLE_WORDS)
                slots[:-1] += np.bincount((found % FREQUENCY_SLOTS).astype(np.int64), minlength=FREQUENCY_SLOTS)
                texts += int((np.diff(bounds) > 0).sum())
        slots[-1] = texts
        used = np.flatnonzero(slots)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(slots[used])], ["slot", "n"])

    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    slots = np.zeros(FREQUENCY_SLOTS + 1, np.int64)
    slots[rows["slot"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return slots[:-1], int(slots[-1])


def slot_weights(frequencies: np.ndarray, texts: int) -> np.ndarray:
    """The damped inverse document frequency of each slot, between 1 and 2."""
    rarity = np.log(max(texts, 2) / np.clip(frequencies, 1, max(texts, 2)))
    return (1 + rarity / math.log(max(texts, 2))).astype(np.float32)


def _samples(owner: np.ndarray, found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """SAMPLES hashes for each text among ``owner``, which is sorted: one row a text."""
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    counts = np.diff(np.r_[first, len(owner)])
    ln_w = np.log(weights).astype(np.float32)
    spread = mixed(found)
    out = np.empty((len(first), SAMPLES), np.uint64)
    for k in range(SAMPLES):
        pick = ((spread * _MULTIPLIERS[k]) >> np.uint64(48)).astype(np.int64)
        r = _R[pick]
        steps = np.floor(ln_w * _INVERSE_R[pick] + _BETA[pick])
        rank = _LN_C[pick] - r * (steps - _BETA[pick] + 1)
        least = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, first), counts))
        least = least[np.r_[True, owner[least][1:] != owner[least][:-1]]]
        out[:, k] = mixed(found[least] * np.uint64(SAMPLES) + np.uint64(k)) + steps[least].astype(np.int64).astype(np.uint64)
    return out


def _sequence_digests(words: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """16 bytes for each text's sequence of words."""
    counts = np.diff(bounds)
    place = (np.arange(len(words)) - np.repeat(bounds[:-1], counts)).astype(np.uint64)
    digests = np.zeros((len(counts), 2), np.uint64)
    runs = np.flatnonzero(counts > 0)
    for half in (0, 1) if len(runs) else ():
        turned = mixed(words + mixed(place * np.uint64(2) + np.uint64(half + 1)))
        digests[runs, half] = np.add.reduceat(turned, bounds[:-1][runs])
    return [row.tobytes() for row in digests]


def signatures(docs: DataFrame, slots: np.ndarray, threshold: float) -> DataFrame:
    """``doc_id``, ``digest`` (equal for equal word sequences), ``bands``, ``rank`` and ranges of the shingles.

    ``rank`` is the mean weight of a text's shingles, which is lowest where most of
    them occur elsewhere. ``slack`` bounds how many shingles differ in alike texts.

    Texts without words have no bands; their digest is that of their bytes.
    Null and empty texts, and rows without an id, have no signature.
    """
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights_of = shared.value
        least = float(weights_of.min())
        for batch in batches:
            done = 0
            for data, offsets in text_slices(batch.column(1)):
                n = len(offsets) - 1
                words, bounds = word_hashes(data, offsets)
                digests = _sequence_digests(words, bounds)
                for i in np.flatnonzero(np.diff(bounds) == 0):
                    digests[i] = hashlib.blake2b(data[offsets[i] : offsets[i + 1]].tobytes(), digest_size=16).digest()
                runs = np.flatnonzero(np.diff(bounds) > 0)
                bands, ranks, slacks, coarse, fine = ([None] * n for _ in range(5))
                if len(runs):
                    owner, found, times = counted_shingles(words, bounds, SHINGLE_WORDS)
                    weights = times * weights_of[(found % FREQUENCY_SLOTS).astype(np.int64)]
                    drawn = _samples(owner, found, weights)
                    keys = np.zeros((len(runs), BANDS), np.uint64)
                    for j in range(BAND_ROWS):
                        keys = mixed(keys + drawn[:, j::BAND_ROWS])
                    ends = np.searchsorted(owner, np.append(runs, n))
                    totals = np.add.reduceat(weights, ends[:-1])
                    for i, row, start, end, total in zip(runs, keys.view(np.int64), ends[:-1], ends[1:], totals.tolist(), strict=True):
                        bands[i], ranks[i] = row, total / (end - start)
                        slacks[i] = total * (1 - threshold) / (1 + threshold) / least + 1e-3
                        coarse[i], fine[i] = odd_ranges(found[start:end], SHINGLE_BITS)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, n),
                        pa.array(digests, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                        pa.array(ranks, pa.float64()),
                        pa.array(slacks, pa.float64()),
                        pa.array(coarse, pa.list_(pa.int64())),
                        pa.array(fine, pa.binary()),
                    ],
                    ["doc_id", "digest", "bands", "rank", "slack", "coarse", "fine"],
                )
                done += n

    rows = docs.where(COMPARABLE).select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(sign, "doc_id long, digest binary, bands array<long>, rank double, slack double, coarse array<long>, fine binary")


def weighted_sets(texts: pa.Array, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct shingles of each text and their weights."""
    for data, offsets in text_slices(texts):
        owner, found, times = counted_shingles(*word_hashes(data, offsets), SHINGLE_WORDS)
        values = times * weights[(found % FREQUENCY_SLOTS).astype(np.int64)]
        ends = np.searchsorted(owner, np.arange(len(offsets)))
        for start, end in zip(ends[:-1], ends[1:], strict=True):
            yield found[start:end], values[start:end]


def weighted_jaccard(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two weighted sets."""
    _, at_left, at_right = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(left[1][at_left], right[1][at_right]).sum())
    return shared / max(float(left[1].sum()) + float(right[1].sum()) - shared, 1e-9)


def verified_links(docs: DataFrame, pairs: DataFrame, slots: np.ndarray, threshold: float) -> DataFrame:
    """The ``pairs(a, b)`` whose texts have a weighted Jaccard similarity of ``threshold`` or more, as ``src, dst``."""
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (weighted_sets(batch.column(i), shared.value) for i in (2, 3))
            alike = [weighted_jaccard(a, b) >= threshold for a, b in zip(*sides, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["src", "dst"]).filter(pa.array(alike, pa.bool_()))

    return with_texts(docs.where(COMPARABLE), pairs).mapInArrow(verify, "src long, dst long")


def _joining_links(sets: list[tuple], classes: np.ndarray, main: int, slack: np.ndarray, coarse: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
    """Pairs of alike texts that together join all classes which any alike pair joins."""
    classes = classes.copy()
    for i in np.flatnonzero(classes != main):
        differences = np.bitwise_count(coarse ^ coarse[i]).sum(axis=1)
        near = np.flatnonzero((differences <= slack + slack[i]) & (classes != classes[i]))
        near = near[np.argsort(differences[near], kind="stable")]
        while len(near):
            j, near = near[0], near[1:]
            if weighted_jaccard(sets[i], sets[j]) >= threshold:
                yield i, j
                classes[classes == classes[i]] = classes[j]
                near = near[classes[near] != classes[i]]


def links_within_blocks(docs: DataFrame, blocks: DataFrame, slots: np.ndarray, threshold: float) -> DataFrame:
    """Links ``(src, dst)`` that join the classes within each block of ``blocks(group, block, doc_id, class_id, main, slack, coarse)``."""
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, 2):
            ids, classes, main, slack = (rows.column(c).to_numpy() for c in ("doc_id", "class_id", "main", "slack"))
            found = []
            for start, end in group_bounds(rows, 2):
                own = slice(start, end)
                part = rows.slice(start, end - start)
                sets = [s for chunk in part.column("text").chunks for s in weighted_sets(chunk, shared.value)]
                coarse = part.column("coarse").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(part), -1)
                found += [(ids[start + i], ids[start + j]) for i, j in _joining_links(sets, classes[own], main[start], slack[own], coarse, threshold)]
            ends = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["src", "dst"])

    texts = docs.where(COMPARABLE).select(F.col("doc_id").cast("long"), "text")
    ordered = blocks.join(texts, "doc_id").select("group", "block", "doc_id", "class_id", "main", "slack", "coarse", "text")
    ordered = ordered.repartition("group", "block").sortWithinPartitions("group", "block", "doc_id")
    return ordered.mapInArrow(link, "src long, dst long")


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs(doc_id, text)`` -> ``doc_id, class_id``: one row for each document.

    ``class_id`` is the smallest ``doc_id`` that a document is linked to, directly
    or through others; a document without a near duplicate has its own. Texts of
    equal words are copies. Null and empty texts are alone, as are rows without
    an id, whose class is null. Rows that repeat an id share a class. Other
    columns are ignored, and an empty table gives no rows.
    """
    frequencies, texts = document_frequencies(docs)
    slots = slot_weights(frequencies, texts)
    signed = stored(signatures(docs, slots, threshold), "signatures")
    copies = stored(signed.groupBy("digest").agg(F.min("doc_id").alias("original")), "copies")
    members = signed.join(copies, "digest")
    distinct = members.where("doc_id = original AND bands IS NOT NULL").dropDuplicates(["doc_id"])
    distinct = stored(distinct.drop("digest", "original"), "distinct-texts")
    # Texts meet in a bucket if they agree in all samples of a band.
    bands = distinct.select("doc_id", "rank", F.posexplode("bands").alias("band", "key"))
    places = bands.select(F.xxhash64("band", "key").alias("group"), "doc_id", "rank")
    verified = lambda pairs: verified_links(docs, pairs, slots, threshold)
    placed, met, links = head_links(distinct, places, RANGES_ALLOW, verified)
    open_ = open_groups(placed, links)
    # Bands often hold the same texts; one of equal buckets is enough. Nine times the slack is about the number of shingles.
    sizes = open_.groupBy("group").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("texts"), F.sum("slack").alias("total"))
    sizes = sizes.dropDuplicates(["n", "texts"]).select("group", F.ceil(F.col("total") * 9 / BLOCK_SHINGLES).alias("blocks"))
    blocks = stored(open_.join(sizes, "group").withColumn("block", F.expr("pmod(xxhash64(doc_id, group), blocks)")), "blocks")
    links = stored(links.unionByName(links_within_blocks(docs, blocks, slots, threshold)), "links")
    across = blocks.where("blocks > 1").drop("class_id", "main")
    if not across.isEmpty():
        rest = pairs_between_classes(open_groups(across, links), f"x.block <> y.block AND {RANGES_ALLOW}").join(met, ["a", "b"], "left_anti")
        links = links.unionByName(verified(stored(promising_pairs(distinct, rest), "candidates")))
    repeated = members.where("doc_id <> original").select(F.col("doc_id").alias("src"), F.col("original").alias("dst"))
    classes = stored(connected_components(links.unionByName(repeated)), "classes")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    return rows.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id")
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
