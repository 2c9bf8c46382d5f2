"""Named input tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from pricefold.sources.lines import read_lines_table, spread


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's price lines, dealt out to as many tasks as the session's
    ``pricefold.parse.tasks`` says; unset, they stay as they scan."""
    tasks = spark.conf.get("pricefold.parse.tasks", None)
    return spread(read_lines_table(spark, f"{data_dir}/price_lines.parquet"), int(tasks) if tasks else None)


def store_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines_table(spark, f"{data_dir}/store_lines.parquet")
