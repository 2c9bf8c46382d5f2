"""Exact top-k search by inner product.

Vectors count as sparse rows of whole numbers. A block of candidates is turned
into postings: for each term, who holds it and with what weight. A query walks
its terms and adds its weight times theirs to a dense array of scores, one for
each candidate; many queries do so at once. The best of each block are selected
without a full sort and merged over the blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefold.llm.tables import read_table
from pricefold.workspace import stored

#: Candidates and queries that one task scores against each other.
CANDIDATE_ROWS, QUERY_ROWS = 4096, 8192
#: Queries whose scores are in memory at a time.
SCORED_TOGETHER = 64
#: A score shares a whole number of 64 bits with the candidate's place in its block.
LARGEST_SCORE = 2.0**50
_NONE = np.iinfo(np.int64).min


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(lengths), max(lengths.max(initial=0), 1)), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


def _length(rows: np.ndarray) -> float:
    """The greatest length of a vector; no inner product exceeds the product of two lengths."""
    return float(np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))


def best_of_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """(query id, candidate id, score) arrays of each query's ``k`` best candidates; equal scores go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    postings = [(holders := np.flatnonzero(column), column[holders]) for column in rows.T]
    back = np.arange(len(ids))[::-1]
    found, longest = [], _length(rows)
    for start in range(0, len(queries), SCORED_TOGETHER):
        part, part_ids = queries[start : start + SCORED_TOGETHER], query_ids[start : start + SCORED_TOGETHER]
        if longest * _length(part) >= LARGEST_SCORE:
            raise ValueError("scores may reach 2^50; scale the vectors down")
        scores = np.zeros((len(part), len(ids)), np.int64)
        for term in range(min(part.shape[1], len(postings))):
            holders, weights = postings[term]
            asking = np.flatnonzero(part[:, term])
            if len(holders) == len(ids) and len(asking) == len(part):
                scores += part[:, term, None] * weights
            elif len(holders) and len(asking):
                scores[np.ix_(asking, holders)] += part[asking, term, None] * weights
        own = part_ids[:, None] == ids
        # The place breaks ties, so that a selection by one number is exact.
        ranks = np.where(own, _NONE, scores * len(ids) + back)
        best = np.argpartition(ranks, -min(k, len(ids)), axis=1)[:, -min(k, len(ids)) :]
        query = np.repeat(np.arange(len(part)), best.shape[1])
        best = best.ravel()
        kept = ~own[query, best]
        found.append(np.stack([part_ids[query], ids[best], scores[query, best]])[:, kept])
    return found


def top_matches(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``queries`` and ``candidates`` of ``id, vector`` -> ``query_id, rank, id, score``.

    Each query's ``k`` candidates of highest inner product (all, if fewer),
    ranked from 1, ties to the smaller id. Candidates with the query's own id are
    left out. Vectors are arrays of whole numbers without nulls; a shorter one counts
    as ending in zeros. Rows with a null id or vector take no part. A repeated query
    is asked once (with its smallest vector); repeated candidates all count.
    Vectors so long that scores may reach 2^50 raise an error.
    """
    known = "id IS NOT NULL AND vector IS NOT NULL"
    queries = stored(queries.where(known).groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    candidates = stored(candidates.where(known).select("id", "vector"), "candidates")
    query_parts = max(1, -(-queries.count() // QUERY_ROWS))
    blocks = max(1, -(-candidates.count() // CANDIDATE_ROWS))
    part = F.pmod(F.xxhash64("id"), F.lit(query_parts)).cast("int")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Every block of queries meets every block of candidates.
    asked = queries.select(part.alias("part"), numbers(blocks).alias("block"), "id", "vector")
    offered = candidates.select(block.alias("block"), numbers(query_parts).alias("part"), "id", "vector")

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, vectors = left.column("id").to_numpy(), _matrix(left.column("vector").combine_chunks())
        asking = _matrix(right.column("vector").combine_chunks())
        found = best_of_block(ids, vectors, right.column("id").to_numpy(), asking, k) if len(ids) and len(asking) else []
        rows = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
        return pa.table({"query_id": rows[0], "id": rows[1], "score": rows[2]})

    pairs = offered.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
    best = pairs.applyInArrow(score, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all others."""
    value = "CAST(floor(256D * CAST(x AS double)) AS long)"
    finite = "x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')"
    vectors = read_table(spark, data_dir, "embeddings").where(f"embedding IS NOT NULL AND forall(embedding, x -> {finite})").select(
        F.col("vec_id").alias("id"), F.expr(f"transform(embedding, x -> {value})").alias("vector")
    )
    found = top_matches(vectors.where("id % 50 = 0"), vectors, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
