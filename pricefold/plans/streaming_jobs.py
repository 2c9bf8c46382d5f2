"""Streaming jobs run to completion over a data folder's landed lines.

The folder's ``price_lines`` Parquet data is the landing area the stream
reads; each job runs with an ``availableNow`` trigger, so it consumes what
has landed and stops, and returns the table its sink maintains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricefold.plans import inputs
from pricefold.plans.history import seeded_history
from pricefold.plans.importer import target_tables
from pricefold.sources.tables import ParquetTables
from pricefold.streaming import jobs
from pricefold.workspace import run_dir

_TS = T.TimestampNTZType()
STREAM_TABLES = {
    "alerts": T.StructType([T.StructField("item_code", T.StringType()), T.StructField("first_snapshot", T.StringType()),
                            T.StructField("first_line_id", T.LongType()), T.StructField("chain_id", T.StringType())]),
    "observations": T.StructType([T.StructField("line_id", T.LongType()), T.StructField("chain_id", T.StringType()),
                                  T.StructField("store_id", T.StringType()), T.StructField("item_code", T.StringType()),
                                  T.StructField("price_update_date", _TS), T.StructField("item_price", T.DoubleType())]),
    "drop_alerts": T.StructType([T.StructField("line_id", T.LongType()), T.StructField("chain_id", T.StringType()),
                                 T.StructField("store_id", T.StringType()), T.StructField("item_code", T.StringType()),
                                 T.StructField("price_update_date", _TS), T.StructField("prev_price", T.DoubleType()),
                                 T.StructField("item_price", T.DoubleType()), T.StructField("drop_ratio", T.DoubleType())]),
    "listing_counts": T.StructType([T.StructField("chain_id", T.StringType()), T.StructField("window_start", _TS),
                                    T.StructField("window_end", _TS), T.StructField("n", T.LongType())]),
    "latest_prices": T.StructType([T.StructField("chain_id", T.StringType()), T.StructField("store_id", T.StringType()),
                                   T.StructField("item_code", T.StringType()), T.StructField("price_update_date", _TS),
                                   T.StructField("item_price", T.DoubleType()), T.StructField("snapshot", T.StringType()),
                                   T.StructField("line_id", T.LongType())]),
}


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    # The pattern finds the table both as one file and as a folder of part files.
    return jobs.line_stream(spark, f"{data_dir}/price_lines.parquet*")


def _state(spark: SparkSession, label: str) -> tuple[ParquetTables, str]:
    base = run_dir(spark, label)
    # A batch reads the version before its own, so one replaced version is enough.
    return ParquetTables(spark, f"{base}/tables", STREAM_TABLES, keep_replaced=1), f"{base}/checkpoint"


def stream_import_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import price files as they land; returns price_facts once all are consumed."""
    tables = target_tables(spark, data_dir, "stream-import")
    jobs.run_to_end(jobs.import_prices_stream(_lines(spark, data_dir), tables, f"{tables.root}/_checkpoint"))
    return tables.read("price_facts")


def stream_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed price lines to the history exactly once; returns the history."""
    history = seeded_history(spark, data_dir, "stream-history")
    jobs.run_to_end(jobs.load_history_stream(_lines(spark, data_dir), history, f"{run_dir(spark, 'stream-history')}/checkpoint"))
    return history.read()


def stream_new_item_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per delivered code missing from the products table."""
    state, checkpoint = _state(spark, "stream-item-alerts")
    items = inputs.table(spark, data_dir, "product_dim")
    jobs.run_to_end(jobs.new_item_alerts_stream(_lines(spark, data_dir), items, state, checkpoint))
    return state.read("alerts")


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for prices more than 15% below the series' previous observation."""
    state, checkpoint = _state(spark, "stream-drop-alerts")
    jobs.run_to_end(jobs.price_drop_alerts_stream(_lines(spark, data_dir), state, checkpoint))
    return state.read("drop_alerts")


def stream_listing_counts_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per chain and hour of update time, maintained by a streaming aggregate."""
    state, checkpoint = _state(spark, "stream-window-counts")
    jobs.run_to_end(jobs.listing_counts_stream(_lines(spark, data_dir), state, checkpoint))
    return state.read("listing_counts")


def stream_latest_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest published price of every store and item, maintained by upserts."""
    state, checkpoint = _state(spark, "stream-latest")
    jobs.run_to_end(jobs.latest_price_stream(_lines(spark, data_dir), state, checkpoint))
    return state.read("latest_prices")
