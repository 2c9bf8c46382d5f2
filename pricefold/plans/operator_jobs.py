"""Single-operator jobs over a data folder: each runs one building block of
the pipelines on the folder's tables, so the block can be checked alone."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.operators import deltas, feeds, stores, voting
from pricefold.plans import feed_jobs, inputs
from pricefold.plans.importer import TABLE_SCHEMAS
from pricefold.plans.roundtrip import embedded_database_url
from pricefold.schemas import STORE_KEY
from pricefold.sources.jdbc import JdbcTables
from pricefold.sources.tables import frozen_copy
from pricefold.workspace import run_dir


def price_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every price file, routed by file name."""
    return feeds.price_file_lines(inputs.price_lines(spark, data_dir))


def store_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the one store file chosen per snapshot."""
    lines = inputs.store_lines(spark, data_dir)
    choice = stores.store_file_choice(lines).select("snapshot", "file_name")
    return feeds.store_file_lines(lines).join(choice, ["snapshot", "file_name"], "left_semi").select(*lines.columns)


def filter_item_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid price rows that carry an item code."""
    return deltas.with_item_code(feed_jobs.valid_price_rows(spark, data_dir))


def filter_store_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid store rows of the chosen files with both key parts."""
    return deltas.store_rows_with_key(feed_jobs.chosen_store_rows(spark, data_dir))


def project_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid price rows with a code, narrowed to the prices table's columns."""
    return deltas.project_prices(filter_item_code(spark, data_dir))


def project_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store table narrowed to its key, as the anti join reads it."""
    return inputs.table(spark, data_dir, "store_dim").select(*STORE_KEY)


def distinct_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered item code once."""
    return deltas.distinct_item_codes(feed_jobs.valid_price_rows(spark, data_dir))


def placeholder_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder product rows for every delivered code."""
    return deltas.placeholder_items(distinct_item_codes(spark, data_dir))


def delta_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of new price rows the import would append."""
    return feed_jobs.new_prices(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-voted value per item and attribute, ties included."""
    return voting.tied_top_values(feed_jobs.history_votes(spark, data_dir))


def _database(spark: SparkSession) -> JdbcTables:
    url = embedded_database_url(f"pricefold_{uuid.uuid4().hex[:10]}")
    return JdbcTables(spark, url, TABLE_SCHEMAS, read_options={"pushDownPredicate": "false"})


def jdbc_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store table published to a database and scanned back whole."""
    db = _database(spark)
    db.append("store_dim", inputs.table(spark, data_dir, "store_dim"))
    return db.read("store_dim")


def jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products table appended twice to a database table, read back."""
    db = _database(spark)
    items = inputs.table(spark, data_dir, "product_dim")
    db.append("product_dim", items)
    db.append("product_dim", items)
    return db.read("product_dim")


def parquet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """A frozen Parquet copy of the prices table, read back."""
    return frozen_copy(inputs.table(spark, data_dir, "price_facts"), f"{run_dir(spark, 'snapshot')}/price_facts")
