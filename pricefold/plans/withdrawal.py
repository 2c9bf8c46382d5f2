"""Taking a faulty delivery back after it was loaded.

A recorded refresh notes for each snapshot which products, prices and stores it
brought, and what products and history held before. Withdrawing a snapshot undoes its
part alone: what was there before, and what other snapshots brought too, stays. Each
table switches to its new version only when that is complete, so a withdrawal that
stops anywhere is simply started again.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefold.operators import deltas, feeds, voting
from pricefold.plans import inputs
from pricefold.plans.history import enhance_items, load_history, seeded_history
from pricefold.plans.importer import NewRows, listed_stores, price_delta, run_import, target_tables
from pricefold.plans.roundtrip import all_tables
from pricefold.schemas import (
    HISTORY_SCHEMA,
    ITEMS_SCHEMA,
    PRICE_KEY,
    PRICES_SCHEMA,
    STORE_FIELDS,
    STORE_KEY,
    STORES_SCHEMA,
    VOTED_ATTRIBUTES,
)
from pricefold.sources.history import HistoryTable, partition_value
from pricefold.sources.tables import ParquetTables
from pricefold.workspace import run_dir, stored

_RUN = [T.StructField("run", T.StringType()), T.StructField("snapshot", T.StringType())]
RECORD_SCHEMAS = {
    # New product codes, new price rows and new store rows of each snapshot.
    "brought_items": T.StructType([*_RUN, T.StructField("item_code", T.StringType())]),
    "brought_prices": T.StructType([*_RUN, *PRICES_SCHEMA.fields]),
    "brought_stores": T.StructType([*_RUN, *STORES_SCHEMA.fields]),
    # Snapshots of a refresh, noted once all that they bring is on record, and those taken back since.
    "delivered": T.StructType(_RUN),
    "withdrawn": T.StructType(_RUN),
    # History rows that the delivered snapshots had before, and products before they were named anew.
    "earlier_history": T.StructType([_RUN[0], *HISTORY_SCHEMA.fields]),
    "earlier_items": T.StructType([_RUN[0], *ITEMS_SCHEMA.fields]),
}


def delivery_record(spark: SparkSession, root: str) -> ParquetTables:
    """The record of what deliveries brought, kept in the folder ``root``."""
    return ParquetTables(spark, root, RECORD_SCHEMAS)


def _of_run(record: ParquetTables, name: str, tag: str) -> DataFrame:
    return record.read(name).where(F.col("run") == tag).drop("run")


def _record_delivery(price_lines: DataFrame, store_lines: DataFrame, tables, history: HistoryTable, record: ParquetTables, tag: str) -> None:
    """Note what each snapshot brings, judged as the import judges it: against the tables before the run."""
    if tag in record.committed_tags("delivered"):
        return
    run = F.lit(tag).alias("run")
    rows = deltas.project_prices(deltas.with_item_code(feeds.strict_price_rows(price_lines)), keep=("snapshot",))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        codes = deltas.new_item_codes(rows, tables.read("product_dim", exclude_tag=tag), keep=("snapshot",))
        record.append("brought_items", codes.select(run, "*"), tag)
        known = deltas.within_times_of(tables.read("price_facts", exclude_tag=tag), rows)
        record.append("brought_prices", price_delta(rows, known, keep=("snapshot",)).select(run, "*"), tag)
    finally:
        rows.unpersist()
    added = listed_stores(store_lines, tables.read("store_dim", exclude_tag=tag))
    record.append("brought_stores", added.select(run, "snapshot", *STORE_FIELDS), tag)
    # Both notes below need the names, which take a scan of all lines to find.
    delivered = stored(price_lines.select("snapshot").union(store_lines.select("snapshot")).distinct(), "delivered")
    record.append("earlier_history", history.read().join(delivered, "snapshot", "left_semi").select(run, "*"), tag)
    record.append("delivered", delivered.select(run, "*"), tag)


def recorded_refresh(price_lines: DataFrame, store_lines: DataFrame, tables, history: HistoryTable, record: ParquetTables, tag: str) -> None:
    """A full refresh whose snapshots can be taken back one by one. The import appends what the record found."""
    _record_delivery(price_lines, store_lines, tables, history, record, tag)
    found = NewRows(*[_of_run(record, name, tag) for name in ("brought_items", "brought_prices", "brought_stores")])
    run_import(price_lines, store_lines, tables, tag=tag, found=found)
    record.append("earlier_items", tables.read("product_dim", exclude_tag=f"{tag}-enhance").select(F.lit(tag).alias("run"), "*"), tag)
    load_history(price_lines, history, tag)
    enhance_items(tables, history, tag=f"{tag}-enhance")


def without_rows(table: DataFrame, taken: DataFrame, key: list[str]) -> DataFrame:
    """``table`` less one copy of a row for each copy in ``taken``; NULL equals NULL.

    Only rows that share a key with ``taken`` are counted; all others pass in one scan.
    """
    keys = taken.select(*[F.col(c).alias(f"taken_{c}") for c in key]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"taken_{c}")) for c in key]
    touched = table.join(keys, same, "left_semi")
    return table.join(keys, same, "left_anti").unionByName(touched.exceptAll(taken.select(*table.columns)))


def withdraw_delivery(snapshot: str, tables, history: HistoryTable, record: ParquetTables, tag: str, after_step=None) -> None:
    """Undo what ``snapshot`` brought in the recorded refresh ``tag``.

    Afterwards the tables are as if that refresh had run without the snapshot. Doing
    it again changes nothing. Later refreshes are not judged anew: a price that they
    delivered too, but left out as known, is gone with the snapshot.
    """
    undo = f"{tag}-without-{partition_value(snapshot)}"
    if undo in tables.committed_tags("product_dim"):
        return

    def of_run(name: str) -> DataFrame:
        return _of_run(record, name, tag)

    named = F.col("snapshot") == snapshot
    delivered = of_run("delivered").where(named)
    if delivered.isEmpty():
        raise ValueError(f"refresh {tag} has no record of snapshot {snapshot}")
    record.append("withdrawn", delivered.select(F.lit(tag).alias("run"), "snapshot"), undo)

    def others(name: str) -> DataFrame:
        """What the snapshots still in force brought."""
        return of_run(name).join(of_run("withdrawn"), "snapshot", "left_anti")

    # One snapshot out of all that the run brought; the table is compared with it three times.
    taken = stored(of_run("brought_prices").where(named).drop("snapshot"), "taken-prices")
    tables.replace("price_facts", without_rows(tables.read("price_facts"), taken, PRICE_KEY), undo)
    if after_step:
        after_step("price_facts")

    # A store goes back to the earliest listing among the other snapshots.
    keys = of_run("brought_stores").where(named).select(*STORE_KEY).distinct()
    again = deltas.first_listing_wins(others("brought_stores").join(keys, STORE_KEY, "left_semi"))
    kept = tables.read("store_dim").join(keys, STORE_KEY, "left_anti")
    tables.replace("store_dim", kept.select(*STORE_FIELDS).unionByName(again.select(*STORE_FIELDS)), undo)
    if after_step:
        after_step("store_dim")

    history.replace_snapshots(of_run("earlier_history").where(named), delivered)
    if after_step:
        after_step("history")

    # Products start from their values before the refresh: those without other votes keep them.
    before = of_run("earlier_items").where("item_code IS NOT NULL")
    later = tables.read("product_dim").join(before.select("item_code"), "item_code", "left_anti")
    brought = of_run("brought_items").where(named).select("item_code")
    gone = brought.join(others("brought_items").select("item_code"), "item_code", "left_anti")
    products = before.unionByName(later).join(gone, "item_code", "left_anti")
    tables.replace("product_dim", voting.enhance_items(products, history.read(), tuple(VOTED_ATTRIBUTES)), undo)


def withdraw_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the whole delivery, then take its latest snapshot back; all rows of the three tables afterwards."""
    tables = target_tables(spark, data_dir, "withdrawal")
    history = seeded_history(spark, data_dir, "withdrawal-history")
    record = delivery_record(spark, run_dir(spark, "withdrawal-record"))
    lines = inputs.price_lines(spark, data_dir)
    recorded_refresh(lines, inputs.store_lines(spark, data_dir), tables, history, record, "refresh")
    latest = lines.agg(F.max("snapshot")).first()[0]
    if latest is not None:
        withdraw_delivery(latest, tables, history, record, "refresh")
    return all_tables(tables)
