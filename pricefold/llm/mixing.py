"""Mix document sources to target weights by balanced sampling.

Each source gets a share of the mixed corpus by its weight. A document of a
source whose target is r times its size is taken r times on average: as many
whole times as fit, and once more with the fraction left. The cube method
decides these last times: it moves the fractions of a few documents at once
along a direction that changes neither the expected number of documents nor the
expected number of words, until one of them becomes 0 or 1. What remains of each
block of documents moves on with the rest of the source's other blocks, until at
most a dozen documents are open; of all ways to settle those, the one that comes
nearest to the source's target is taken. Each source is settled by itself, whatever
the size of others.

The blocks, and so the result, depend on the rows alone, not on how Spark deals
them out.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.tables import read_table
from pricefold.workspace import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_DOCUMENTS = 1000
#: A settled block leaves at most two open documents, so this many blocks fill one of the next turn.
BLOCKS_TOGETHER = 400
OPEN_AT_LAST = 12


def source_targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Words to take from each source: ``share`` of all words by weight, none above ``most`` times its own.

    What a capped source can't take goes to the others by weight, again and
    again until none is above its cap. Sources without weight get nothing.
    """
    targets = {s: 0.0 for s in sizes}
    free = {s for s in sizes if weights.get(s, 0) > 0}
    left = share * sum(sizes.values())
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * unit >= most * sizes[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in free}
        targets |= {s: most * sizes[s] for s in full}
        left = max(0.0, left - sum(targets[s] for s in full))
        free -= full
    return targets


def cycled_weights(sources: list, cycle: tuple[float, ...]) -> dict:
    """Weights for sources in code point order, null last, repeating ``cycle``."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def _settle(chance: np.ndarray, size: np.ndarray, first: int) -> None:
    """Move ``chance`` in place until at most two entries from ``first`` on lie strictly between 0 and 1.

    The sums of chance and of chance * size stay as they are.
    """
    open_ = []
    for i in range(first, len(chance)):
        if not 0 < chance[i] < 1:
            continue
        open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = open_
        move = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        room = min((1 - chance[j]) / m if m > 0 else -chance[j] / m for j, m in zip(open_, move, strict=True) if m)
        for j, m in zip(open_, move, strict=True):
            value = chance[j] + room * m
            chance[j] = 0.0 if value < 1e-9 else 1.0 if value > 1 - 1e-9 else value
        open_ = [j for j in open_ if 0 < chance[j] < 1]


def _land(chance: np.ndarray, size: np.ndarray, words: float) -> None:
    """Settle the few open entries so that chance * size comes nearest to ``words``."""
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    if not len(open_):
        return
    ways = (np.arange(1 << len(open_))[:, None] >> np.arange(len(open_))) & 1
    rest = words - (chance * size).sum() + (chance[open_] * size[open_]).sum()
    off_words = np.abs(ways @ size[open_] - rest)
    off_count = np.abs(ways.sum(axis=1) - chance[open_].sum())
    chance[open_] = ways[np.lexsort([off_count, off_words])[0]]


def _settle_block(block: pd.DataFrame) -> pd.DataFrame:
    """Settle all documents of a source's only block, or all but a few of one block among several.

    In a source's first block, documents of all sizes stay open until its last turn, so
    that some choice among them comes close to the target.
    """
    block = block.sort_values(["place", "doc_id", "size"], na_position="first", ignore_index=True)
    chance, size = block["chance"].to_numpy(np.float64, copy=True), block["size"].to_numpy(np.float64)
    by_size = np.argsort(size, kind="stable")
    spread = OPEN_AT_LAST - 2 if block["block"].iloc[0] == 0 else 0
    kept = np.unique(np.linspace(0, len(size) - 1, spread).astype(int))
    order = np.concatenate([by_size[kept], np.delete(by_size, kept)])
    turned, sizes = chance[order], size[order]
    words = (turned * sizes).sum()
    _settle(turned, sizes, len(kept))
    if block["blocks"].iloc[0] <= 1:
        _land(turned, sizes, words)
    chance[order] = turned
    return block.assign(chance=chance)


def mix_sources(docs: DataFrame, weights: Callable[[list], dict], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``docs(doc_id, text, source)`` -> how often to take each document.

    ``weights`` gives each source its weight from the list of sources (null is a
    source). The mix holds ``share`` times all words; no source, and no document,
    is taken more than ``most`` times. Returns ``doc_id, source, size, source_size,
    target, copies``. Documents without words, and null texts, have size 0. Rows
    that repeat are separate documents. Other columns are ignored; an empty table
    gives no rows. Sources are held on the driver, one number each.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes",
    )
    totals = {r.source: (r.words, r.rows) for r in sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()}
    targets = source_targets({s: words for s, (words, _) in totals.items()}, weights(list(totals)), share, most)
    plan = [
        (s, words, targets[s], targets[s] / words if words else 0.0, -(-rows // BLOCK_DOCUMENTS))
        for s, (words, rows) in totals.items()
    ]
    plan = spark.createDataFrame(plan, "of string, source_size long, target double, rate double, blocks long")
    place = F.xxhash64("doc_id", "size")
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", F.floor("rate").alias("whole"),
        (F.col("rate") - F.floor("rate")).alias("chance"), place.alias("place"),
        F.pmod(F.shiftright(place, 20), F.col("blocks")).alias("block"), "blocks",
    )
    blocks = max((-(-n // BLOCK_DOCUMENTS) for _, n in totals.values()), default=1)
    settled = []
    while True:
        turned = stored(rows.groupBy("source", "block").applyInPandas(_settle_block, rows.schema), "mix")
        if blocks <= 1:
            settled.append(turned)
            break
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(turned.where(~is_open))
        fewer = {"block": F.floor(F.col("block") / BLOCKS_TOGETHER), "blocks": F.ceil(F.col("blocks") / BLOCKS_TOGETHER)}
        rows = turned.where(is_open).withColumns(fewer)
        blocks = -(-blocks // BLOCKS_TOGETHER)
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    copies = (F.col("whole") + F.round("chance")).cast("int").alias("copies")
    return result.select("doc_id", "source", "size", "source_size", "target", copies)


def mixed_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed with source weights 5, 2 and 1 in turn: the words taken from each."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(docs, lambda sources: cycled_weights(sources, (5, 2, 1)))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
