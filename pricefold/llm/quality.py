"""Score the quality of texts by how well they compress.

Two zstandard dictionaries are trained, on good and on bad labelled texts. A text
compresses better with the dictionary of its like. The difference of the two sizes,
relative to their sum, is turned into the probability of a good text by a logistic
curve, which also sees how far the text compresses at all: text that repeats itself
compresses well with either dictionary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.tables import read_table

DICTIONARY_BYTES = 112_640
LEVEL = 3
#: Labelled texts of each kind to learn from at most, half for the dictionary and half for the curve.
LEARNED_TEXTS = 4000
ACCEPTED = 0.3


def _dictionary(texts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(4096, sum(map(len, texts)) // 8)), texts).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: they serve as they are
        return b"\n".join(texts)[-DICTIONARY_BYTES:] or b"\n"


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=held, level=LEVEL, write_content_size=False, write_dict_id=False)


class CompressionQuality:
    """The probability that a text is good, learned from (text, is good, weight) rows.

    With labels of one kind only, every text counts as that kind; without any, as good.
    """

    def __init__(self, rows: list[tuple[str, int, float]]):
        kinds = {good for _, good, _ in rows}
        self.constant = None if len(kinds) == 2 else float(min(kinds, default=1))
        if self.constant is not None:
            return
        sides = {good: [row for row in rows if row[1] == good] for good in (0, 1)}
        self.dictionaries = [_dictionary([t.encode() for t, _, _ in sides[good][::2] if t]) for good in (0, 1)]
        held_back = [row for side in sides.values() for row in (side[1::2] or side)]
        self.mean, self.spread = 0.0, 1.0
        found = self._features([t.encode() for t, _, _ in held_back])[:, 1:]
        self.mean, self.spread = found.mean(axis=0), found.std(axis=0) + 1e-9
        self._fit(np.c_[np.ones(len(found)), (found - self.mean) / self.spread], held_back)

    def _fit(self, x: np.ndarray, rows: list[tuple[str, int, float]]) -> None:
        """Logistic regression by Newton's method with a small penalty."""
        y, weight = np.array([r[1] for r in rows], float), np.array([r[2] for r in rows])
        weight = weight / weight.mean()
        self.curve = np.zeros(x.shape[1])
        for _ in range(40):
            p = 1 / (1 + np.exp(-np.clip(x @ self.curve, -30, 30)))
            slope = (x.T * (weight * p * (1 - p))) @ x + 0.1 * np.eye(len(self.curve))
            self.curve -= np.linalg.solve(slope, x.T @ (weight * (p - y)) + 0.1 * self.curve)

    def _features(self, texts: list[bytes]) -> np.ndarray:
        bad, good = map(_compressor, self.dictionaries)
        sizes = np.array([(len(bad.compress(t)), len(good.compress(t)), len(t)) for t in texts], float).reshape(-1, 3)
        total = sizes[:, 0] + sizes[:, 1]
        base = np.stack([(sizes[:, 0] - sizes[:, 1]) / total, total / 2 / (sizes[:, 2] + 20), np.log1p(sizes[:, 2]) / 10], axis=1)
        products = [base[:, i] * base[:, j] for i in range(3) for j in range(i + 1)]
        rows = np.stack([*base.T, *products], axis=1)
        return np.c_[np.ones(len(rows)), (rows - self.mean) / self.spread]

    def score(self, texts: list[str | None]) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(texts), self.constant)
        x = self._features([(t or "").encode() for t in texts])
        return 1 / (1 + np.exp(-np.clip(x @ self.curve, -30, 30)))


def learn_quality(docs: DataFrame, labels: DataFrame, learned_texts: int = LEARNED_TEXTS) -> CompressionQuality:
    """Learn from the texts of ``docs(doc_id, text)`` that ``labels(doc_id, quality)`` calls good (1) or bad (0).

    Takes up to ``learned_texts`` of each kind, chosen by a hash of their ids, and
    weighs them so that both kinds count as often as they are labelled.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    counts = {r.quality: r.n for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = known.where("quality = 0").orderBy(*order).limit(learned_texts)
    chosen = chosen.unionByName(known.where("quality = 1").orderBy(*order).limit(learned_texts))
    # At most twice ``learned_texts`` ids.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows = sorted((r.doc_id, r.quality, r.text or "") for r in rows)
    taken = {q: sum(r[1] == q for r in rows) for q in counts}
    return CompressionQuality([(text, quality, counts[quality] / taken[quality]) for _, quality, text in rows])


def score_quality(docs: DataFrame, model: CompressionQuality) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that ``text`` is good.

    A null text counts as empty. A column of ``docs`` named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.withColumn("score", F.lit(0.0))
    at_text, at_score = rows.columns.index("text"), rows.columns.index("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                scores = pa.array(shared.value.score(part.column(at_text).to_pylist()), pa.float64())
                columns = [scores if i == at_score else c for i, c in enumerate(part.columns)]
                yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

    return rows.mapInArrow(score, rows.schema)


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; a fifth of the labelled ones is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
