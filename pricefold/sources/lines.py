"""Delivered feed lines.

A delivery is a folder ``<root>/<snapshot>/output/`` of pipe-delimited files,
each starting with a header line. The library works on *lines*: one row per
line with ``line_id, snapshot, file_name, line``. Lines come either from a
table that already holds them (for example one an upstream loader fills) or
from the landing tree itself.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricefold.schemas import LINES_SCHEMA, PRICE_FIELDS, STORE_FIELDS

PRICE_HEADER = "|".join(PRICE_FIELDS)
STORE_HEADER = "|".join(STORE_FIELDS)


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of lines with columns ``line_id, snapshot, file_name, line``."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def spread(lines: DataFrame, parts: int | None) -> DataFrame:
    """Lines dealt out to ``parts`` tasks; None leaves them as they scan, without a shuffle.

    Parsing is the CPU-heavy step and runs per task, so this helps where a
    delivery comes as one large row group, which one task would parse alone.
    """
    return lines.repartition(parts, "line_id") if parts else lines


def by_snapshot(lines: DataFrame, path: str) -> dict[str, DataFrame]:
    """The lines of each snapshot, in order of snapshots, from a copy in the new folder ``path``.

    The copy has a folder for each snapshot, so a job that takes one after the other
    reads each line once, instead of all lines for every snapshot.
    """
    found = Observation("snapshots")
    # The folder's name has a letter more than the snapshot: an empty name would come back as NULL.
    copied = lines.observe(found, F.collect_set("snapshot").alias("names")).withColumn("folder", F.concat(F.lit("s"), "snapshot"))
    copied.write.partitionBy("folder").parquet(path)
    copy = lines.sparkSession.read.schema(copied.schema).parquet(path)
    return {name: copy.where(F.col("folder") == f"s{name}").select(*lines.columns) for name in sorted(found.get["names"])}


def read_landing_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``<root>/*/output/`` as lines, header lines dropped.

    Files are read as plain text, one record per line and no CSV quoting, so
    the strict and lenient parses see the raw text; the read splits large
    files across tasks. Header lines are recognised by their text, which
    needs no shuffle. ``line_id`` is unique within one read and increases
    along a file, which is the only order the jobs rely on.
    """
    return (
        spark.read.text(f"{root}/*/output/*")
        .select(
            F.monotonically_increasing_id().alias("line_id"),
            F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/output/[^/]+$", 1).alias("snapshot"),
            F.col("_metadata.file_name").alias("file_name"),
            F.regexp_replace("value", "\r$", "").alias("line"),
        )
        .where(~F.col("line").isin(PRICE_HEADER, STORE_HEADER))
    )
