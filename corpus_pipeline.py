"""From raw documents to token files: the stages of the training-data pipeline.

Each stage is a function of (spark, docs, data_dir). It works on all documents
that the one before has kept and returns them with the columns they came with;
the last returns a digest of the files it wrote. Columns named like those that an
operator adds are carried through unharmed. Rows without a ``doc_id`` are kept
unless their text is rejected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.decontamination import benchmark_hits
from pricefold.llm.mixing import cycled_weights, mix_sources
from pricefold.llm.near_duplicates import near_duplicate_classes
from pricefold.llm.quality import ACCEPTED, learn_quality, score_quality
from pricefold.llm.tables import read_table
from pricefold.llm.token_files import default_tokenizer, write_and_check
from pricefold.workspace import stored


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and one column with all others, so that names can't clash."""
    rest = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*rest, F.lit(0).alias("_")).alias("rest"))


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return _unpacked(score_quality(_packed(docs), model).where(F.col("score") >= ACCEPTED), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates: that with the smallest ``doc_id``."""
    classes = near_duplicate_classes(docs)
    first = stored(classes.where("doc_id = class_id").select("doc_id").distinct(), "first-copies")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = benchmark_hits(_packed(docs), read_table(spark, data_dir, "benchmark"))
    return _unpacked(found.where(F.size("hits") == 0), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach weights of 5, 2 and 1 in turn."""
    # A row without an id goes by its text; rows that share an id are taken equally often.
    key = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    mixed = mix_sources(docs.select(key.alias("doc_id"), "text", "source"), lambda sources: cycled_weights(sources, (5, 2, 1)))
    copies = stored(mixed.groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").alias("_copies")).where("_copies > 0"), "copies")
    taken = docs.join(copies, key == F.col("_key"))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mix; each document's place, length and checksum read back from them."""
    return write_and_check(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each stored before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
