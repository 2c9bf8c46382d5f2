"""Clusters of vectors around moving centroids, on dictionaries of subvectors.

Vectors of whole numbers are stored once in chunks. Their dimensions are cut into
blocks, and each chunk keeps, for every block, a dictionary of the distinct
subvectors found there and one code a vector, without any loss. A round computes the
exact squared distance of every dictionary entry to every centroid once and adds up
these partial distances by code. Sums of clusters come from counts of codes in the
same way. All numbers are whole, so results don't depend on how rows are dealt out.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.tables import read_table
from pricefold.workspace import stored

#: Dimensions that share a dictionary, and vectors of a chunk.
BLOCK_WIDTH, CHUNK_ROWS = 2, 1 << 14
CHUNKS = "ids array<long>, codes array<binary>, entries array<binary>"


def encode_block(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a table and the number of each row among them."""
    codes = np.zeros(len(rows), np.int64)
    for column in rows.T:
        found, values = np.unique(column, return_inverse=True)
        _, first, codes = np.unique(codes * len(found) + values, return_index=True, return_inverse=True)
    return rows[first], codes


def encoded(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vectors(id, vector)`` in chunks of codes and dictionaries."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0

        def chunk() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting)
            table = rows.column(1).combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
            blocks = [encode_block(table[:, i : i + BLOCK_WIDTH]) for i in range(0, dimensions, BLOCK_WIDTH)]
            row = {"ids": rows.column(0).to_pylist(), "codes": [c.astype("<u2").tobytes() for _, c in blocks], "entries": [e.astype("<i8").tobytes() for e, _ in blocks]}
            return pa.RecordBatch.from_pylist([row], _CHUNK_TYPE)

        for batch in batches:
            while len(batch):
                part = batch.slice(0, CHUNK_ROWS - n)
                batch = batch.slice(len(part))
                waiting.append(part)
                n += len(part)
                if n == CHUNK_ROWS:
                    yield chunk()
                    waiting, n = [], 0
        if n:
            yield chunk()

    return vectors.mapInArrow(encode, CHUNKS)


_CHUNK_TYPE = pa.schema([("ids", pa.list_(pa.int64())), ("codes", pa.list_(pa.binary())), ("entries", pa.list_(pa.binary()))])


def _chunks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, list[tuple[slice, np.ndarray, np.ndarray]]]]:
    """The ids of each chunk and, for each block, its dimensions, dictionary and codes."""
    for batch in batches:
        for i in range(len(batch)):
            ids, codes, entries = (column[i] for column in batch.columns)
            blocks = []
            for b, (coded, words) in enumerate(zip(codes.values, entries.values, strict=True)):
                dims = slice(b * BLOCK_WIDTH, min((b + 1) * BLOCK_WIDTH, dimensions))
                table = np.frombuffer(words.as_py(), "<i8").reshape(-1, dims.stop - dims.start)
                blocks.append((dims, table, np.frombuffer(coded.as_py(), "<u2")))
            yield ids.values, blocks


def _nearest(n: int, blocks: list[tuple[slice, np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the smaller number if several are, and its squared distance."""
    total = np.zeros((n, len(centroids)), np.int64)
    for dims, words, codes in blocks:
        total += ((words[:, None] - centroids[None, :, dims]) ** 2).sum(axis=2)[codes]
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(n), nearest]


def moved_centroids(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of the vectors nearest to it, rounded down; those without any stay."""
    k, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for ids, blocks in _chunks(batches, dimensions):
            nearest, _ = _nearest(len(ids), blocks, centroids)
            counts += np.bincount(nearest, minlength=k)
            for dims, words, codes in blocks:
                times = np.bincount(nearest * len(words) + codes, minlength=k * len(words)).reshape(k, -1)
                sums[:, dims] += times @ words
        used = np.flatnonzero(counts)
        columns = [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    parts = chunks.mapInArrow(add_up, "cluster long, n long, sums array<long>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum("part").alias("total"))
    moved = centroids.copy()
    for row in totals.collect():  # at most a row for each component of a centroid
        moved[row.cluster, row["at"]] = row.total // row.n
    return moved


def first_centroids(vectors: DataFrame, k: int, salt: str) -> np.ndarray:
    """The ``k`` vectors whose ids, written behind ``salt``, have the smallest SHA-256; all, if there are fewer."""
    key = F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 256)
    rows = vectors.where("id IS NOT NULL").select(key.alias("key"), "vector").orderBy("key", "vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64)


def cluster_vectors(vectors: DataFrame, dimensions: int, k: int, rounds: int, salt: str = "1:") -> DataFrame:
    """``vectors(id long, vector array<long>)`` -> ``id, cluster, distance, cluster_inertia, inertia, centroid``.

    Starts from ``k`` vectors chosen by a hash of their ids (fewer, if there are
    fewer ids), moves the centroids ``rounds`` times and assigns every vector to
    the nearest, ties to the smaller number. ``distance`` is squared, the inertias
    add it up over the cluster and over all, and ``centroid`` is the final one.
    Vectors that are null, of another length or hold a null take no part. Repeated
    rows all count. Rows with a null id are assigned but start no cluster. Without
    any id there are no rows. Raises an error if a component is so large that
    distances would not fit 64 bits.
    """
    known = vectors.where(F.expr(f"size(vector) = {dimensions} AND forall(vector, x -> x IS NOT NULL)")).select("id", "vector")
    most = int(2**30 / dimensions**0.5)
    checked = F.expr(f"transform(vector, x -> if(x BETWEEN -{most} AND {most}, x, raise_error('a component is too large for exact distances')))")
    centroids = first_centroids(known, k, salt)
    if not len(centroids):
        return known.selectExpr("id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "vector AS centroid").where("false")
    chunks = stored(encoded(known.select("id", checked.alias("vector")), dimensions), "vectors")
    for _ in range(rounds):
        centroids = moved_centroids(chunks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _chunks(batches, dimensions):
            nearest, distance = _nearest(len(ids), blocks, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = stored(chunks.mapInArrow(assign, "id long, cluster int, distance long"), "assigned")
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    rows = [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()]
    summary = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(summary), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")  # k rows


def embedding_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings, whose components count in steps of 1/64."""
    finite = "x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')"
    vectors = read_table(spark, data_dir, "embeddings").where(f"size(embedding) = 64 AND forall(embedding, x -> {finite})")
    whole = F.expr("transform(embedding, x -> CAST(floor(64D * CAST(x AS double)) AS long))")
    found = cluster_vectors(vectors.select(F.col("vec_id").alias("id"), whole.alias("vector")), dimensions=64, k=16, rounds=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
