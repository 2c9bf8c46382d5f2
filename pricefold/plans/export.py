"""Ordered and clustered exports of the target tables.

Strings order in binary (UTF-8 byte) order and NULLs first, Spark's default
ascending order. A global sort range-partitions the rows, so written files
are clustered by the sort key and each holds one key range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.plans import inputs
from pricefold.schemas import PRICE_COLUMNS, PRICE_KEY, STORE_FIELDS, STORE_KEY
from pricefold.workspace import run_dir, stored


def sort_prices(prices: DataFrame) -> DataFrame:
    return prices.select(*PRICE_COLUMNS).orderBy(*PRICE_KEY)


def sort_stores(store: DataFrame) -> DataFrame:
    return store.select(*STORE_FIELDS).orderBy(*STORE_KEY)


def sort_item_codes(items: DataFrame) -> DataFrame:
    return items.select("item_code").orderBy("item_code")


def write_clustered(sorted_rows: DataFrame, path: str) -> None:
    """Write an ordered export; part files follow the order of their key ranges."""
    sorted_rows.write.mode("errorifexists").parquet(path)


def numbered(rows: DataFrame, order: list[str], column: str) -> tuple[DataFrame, int]:
    """``rows`` with their place in the given order, from 0, as ``column``, and their number.

    Rows are sorted in parallel and written with their place within their part; only
    the parts' sizes, one number each, come to the driver.
    """
    kept = [c for c in rows.columns if c != column]
    parts = stored(rows.select(*kept).orderBy(*order).withColumn(column, F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(column, 33)
    sizes = sorted(parts.groupBy(part.alias("part")).count().collect())
    begins, total = [], 0
    for number, size in sizes:
        begins.append((number, total - (number << 33)))
        total += size
    shifts = F.broadcast(rows.sparkSession.createDataFrame(begins, "_part long, _shift long"))
    placed = parts.join(shifts, part == F.col("_part")).withColumn(column, F.col(column) + F.col("_shift"))
    return placed.select(*kept, column), total


def write_for_filters(prices: DataFrame, path: str, cuts: int = 8) -> None:
    """Write all rows to ``cuts`` x ``cuts`` equally large files, folders ``file_no=<n>``, that suit filters on a store and on an item.

    The rows in store order are cut into equal strips, and each strip in item order into
    equal files. A store lies in few strips and an item in few files of each strip, also
    one that holds much of the table, since cuts may pass through it. The files' column
    statistics let a filter skip the others.
    """
    store, item = ["chain_id", "store_id"], ["item_code", "price_update_date"]
    by_store, total = numbered(prices.select(*PRICE_COLUMNS), store + item, "_place")
    strips = by_store.withColumn("_strip", F.expr(f"_place * {cuts}L div {max(total, 1)}L"))
    by_item, _ = numbered(strips, ["_strip", *item, *store], "_place")
    file_no = F.expr(f"CAST(_place * {cuts * cuts}L div {max(total, 1)}L AS int)")
    files = by_item.select(*PRICE_COLUMNS, file_no.alias("file_no")).repartition(cuts * cuts, "file_no")
    files.sortWithinPartitions("file_no", *item, *store).write.partitionBy("file_no").parquet(path)


def prices_clustered_for_filters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """price_facts exported so that a filter on one store or item opens few files; the rows read back with their file's number."""
    path = run_dir(spark, "clustered-prices")
    prices = inputs.table(spark, data_dir, "price_facts")
    write_for_filters(prices, path)
    fields = prices.select(*PRICE_COLUMNS).schema.add("file_no", "integer")
    return spark.read.schema(fields).parquet(path)


def sorted_price_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """price_facts exported to files clustered by chain, store, item code and
    update time; the exported rows in that order."""
    path = run_dir(spark, "price-export")
    write_clustered(sort_prices(inputs.table(spark, data_dir, "price_facts")), path)
    return sort_prices(spark.read.parquet(path))


def sorted_store_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """store_dim ordered by chain id and store id as strings."""
    return sort_stores(inputs.table(spark, data_dir, "store_dim"))


def sorted_item_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table's item codes in ascending order, duplicates kept."""
    return sort_item_codes(inputs.table(spark, data_dir, "product_dim"))


# The exports stated in plain SQL (DuckDB dialect); test oracles.
SORTED_PRICES_SQL = """
SELECT chain_id, sub_chain_id, store_id, item_id, item_price, qty, item_code, price_update_date
FROM price_facts
ORDER BY chain_id NULLS FIRST, store_id NULLS FIRST, item_code NULLS FIRST, price_update_date NULLS FIRST
"""
SORTED_STORES_SQL = """
SELECT chain_id, chain_name, store_id, store_name, store_address, store_city, store_zipcode
FROM store_dim ORDER BY chain_id NULLS FIRST, store_id NULLS FIRST
"""
SORTED_ITEM_CODES_SQL = "SELECT item_code FROM product_dim ORDER BY item_code NULLS FIRST"
