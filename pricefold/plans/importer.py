"""The import: new items, prices and stores of a delivery appended to the
target tables.

Everything a run adds is judged against the tables as they stood before the
run, read once as frozen file lists. Each append is all-or-nothing and
tagged with the run, so a run that stops part-way can be started again with
the same tag: it skips what was committed and redoes the rest, and the
tables end as after one uninterrupted run.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from pricefold.operators import deltas, feeds, stores
from pricefold.plans import inputs
from pricefold.schemas import ITEMS_SCHEMA, PRICE_COLUMNS, PRICES_SCHEMA, STORE_FIELDS, STORES_SCHEMA
from pricefold.sources.tables import ParquetTables
from pricefold.workspace import run_dir, stored

TABLE_SCHEMAS = {"product_dim": ITEMS_SCHEMA, "price_facts": PRICES_SCHEMA, "store_dim": STORES_SCHEMA}

# Order of the appends within one import.
STEPS = ("product_dim", "price_facts", "store_dim")


@dataclass
class NewRows:
    """What a delivery adds to the tables, found before its import; each row with the ``snapshot`` that lists it."""

    codes: DataFrame
    prices: DataFrame
    stores: DataFrame


@dataclass
class ImportReport:
    rows_added: dict[str, int] = field(default_factory=dict)
    #: The price rows as found, with their line ids or occurrence counts, where asked for.
    new_prices: DataFrame | None = None

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        data = [(name, int(self.rows_added.get(name, 0))) for name in STEPS]
        labels = {"product_dim": "items", "price_facts": "prices", "store_dim": "store"}
        return spark.createDataFrame([(labels[n], c) for n, c in data], "table_name string, rows_added bigint")


def import_items_and_prices(
    price_lines: DataFrame,
    tables,
    tag: str,
    report: ImportReport | None = None,
    after_step: Callable[[str], None] | None = None,
    null_safe: bool = False,
    once_per_key: bool = False,
    keep_new_prices: bool = False,
    found: NewRows | None = None,
) -> ImportReport:
    """Append placeholder products for unseen codes, then unseen price rows.

    Lines are routed by file name; malformed lines and rows without a code are
    dropped. A new price key seen k times in the delivery is appended k times;
    a row with a NULL key part is appended on every run. Both targets give the
    tables as they stood before the run: Parquet tables by their file lists,
    database tables by a copy taken at the start.

    Only known prices of the delivery's time range are compared. Each append holds
    the update times of its delivery, so the scan skips most files of a long history.

    Two opt-in fixes: ``null_safe`` lets NULL key parts match NULL, so such
    rows are not appended again on every run; ``once_per_key`` appends one row
    per new key and delivery instead of one per occurrence. ``keep_new_prices``
    stores the new price rows and reports them. With ``found``, its rows are appended
    and the lines are not parsed and compared again.
    """
    report = report or ImportReport()

    def append(table: str, rows: DataFrame) -> None:
        report.rows_added[table] = tables.append(table, rows, tag).rows
        if after_step:
            after_step(table)

    if found:
        append("product_dim", deltas.placeholder_items(deltas.distinct_item_codes(found.codes)))
        append("price_facts", found.prices.select(*PRICE_COLUMNS))
        return report
    items_before = tables.read("product_dim", exclude_tag=tag)
    prices_before = tables.read("price_facts", exclude_tag=tag)
    # Both deltas read the parsed rows; keep only the columns they need.
    rows = deltas.project_prices(deltas.with_item_code(feeds.strict_price_rows(price_lines)))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append("product_dim", deltas.placeholder_items(deltas.new_item_codes(rows, items_before)))
        prices_before = deltas.within_times_of(prices_before, rows)
        added = price_delta(rows, prices_before, null_safe, once_per_key)
        if keep_new_prices:
            added = report.new_prices = stored(added, "new-prices")
        append("price_facts", added.select(*PRICE_COLUMNS))
    finally:
        rows.unpersist()
    return report


def price_delta(rows: DataFrame, prices_before: DataFrame, null_safe: bool = False, once_per_key: bool = False, keep=("line_id",)):
    """The price rows an import appends: new against the table before the run,
    optionally null-safe and optionally one row per new key."""
    delta = deltas.new_prices(rows, prices_before, null_safe=null_safe, keep=keep)
    return deltas.dedupe_new_prices(delta) if once_per_key else delta


def import_stores(
    store_lines: DataFrame,
    tables,
    tag: str,
    report: ImportReport | None = None,
    after_step: Callable[[str], None] | None = None,
    found: NewRows | None = None,
) -> ImportReport:
    """Append stores whose (chain_id, store_id) is unseen, from the chosen store
    file of each snapshot. The earliest snapshot listing a store wins and all
    its rows there are kept; later renames are ignored."""
    report = report or ImportReport()
    listed = found.stores if found else listed_stores(store_lines, tables.read("store_dim", exclude_tag=tag))
    added = deltas.first_listing_wins(listed).select(*STORE_FIELDS)
    report.rows_added["store_dim"] = tables.append("store_dim", added, tag).rows
    if after_step:
        after_step("store_dim")
    return report


def listed_stores(store_lines: DataFrame, before: DataFrame) -> DataFrame:
    """Rows of the chosen store files whose store ``before`` lacks, from every snapshot."""
    chosen = stores.chosen_store_rows(feeds.strict_store_rows(store_lines), stores.store_file_choice(store_lines))
    return deltas.new_stores(chosen, before)


def run_import(price_lines: DataFrame, store_lines: DataFrame, tables, tag: str, after_step=None, found: NewRows | None = None) -> ImportReport:
    """Items, then prices, then stores; rows added per table as observed in the writes."""
    report = import_items_and_prices(price_lines, tables, tag, after_step=after_step, found=found)
    return import_stores(store_lines, tables, tag, report, after_step=after_step, found=found)


def appended_rows(tables: ParquetTables, table: str, tag: str) -> DataFrame:
    """The rows that the run of ``tag`` has appended to ``table``, read from its own files."""
    others = set(tables.live_folders(table, exclude_tag=tag))
    own = [folder for folder in tables.live_folders(table) if folder not in others]
    reader = tables.spark.read.schema(tables.schemas[table])
    return reader.parquet(*own) if own else tables.spark.createDataFrame([], tables.schemas[table])


def target_tables(spark: SparkSession, data_dir: str, label: str) -> ParquetTables:
    """Target tables for a run over a data folder: its product_dim, price_facts
    and store_dim are attached as the tables before the run; writes go to a
    fresh folder under the session's shared folder."""
    attached = {name: f"{data_dir}/{name}.parquet" for name in TABLE_SCHEMAS}
    return ParquetTables(spark, run_dir(spark, label), TABLE_SCHEMAS, attached)


# -- jobs over a data folder ------------------------------------------------------


def import_items_and_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a delivery's items and prices; returns price_facts after the run."""
    tables = target_tables(spark, data_dir, "import")
    import_items_and_prices(inputs.price_lines(spark, data_dir), tables, tag="run")
    return tables.read("price_facts")


def import_stores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a delivery's stores; returns store_dim after the run."""
    tables = target_tables(spark, data_dir, "import-stores")
    import_stores(inputs.store_lines(spark, data_dir), tables, tag="run")
    return tables.read("store_dim")


def run_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole import and report the rows added to each table."""
    tables = target_tables(spark, data_dir, "run-import")
    report = run_import(inputs.price_lines(spark, data_dir), inputs.store_lines(spark, data_dir), tables, tag="run")
    return report.as_dataframe(spark)


def _variant_job(spark: SparkSession, data_dir: str, label: str, null_safe: bool, once_per_key: bool) -> DataFrame:
    tables, lines = target_tables(spark, data_dir, label), inputs.price_lines(spark, data_dir)
    return import_items_and_prices(lines, tables, "run", null_safe=null_safe, once_per_key=once_per_key, keep_new_prices=True).new_prices


def import_prices_null_safe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new prices with NULL key parts matching NULL; returns the rows appended."""
    return _variant_job(spark, data_dir, "import-null-safe", null_safe=True, once_per_key=False)


def import_prices_deduplicated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each new price key once per delivery; returns the rows appended with their counts."""
    return _variant_job(spark, data_dir, "import-once", null_safe=False, once_per_key=True)


class StopRequested(RuntimeError):
    """Raised by a step hook to stop an import part-way."""


def resume_import_after_stop_job(spark: SparkSession, data_dir: str, stop_after: str = "product_dim") -> DataFrame:
    """Stop an import after one committed step, start it again with the same
    tag, and return price_facts, which equals one uninterrupted run."""
    tables = target_tables(spark, data_dir, "resume")
    lines = inputs.price_lines(spark, data_dir)

    def stop(step: str) -> None:
        if step == stop_after:
            raise StopRequested(step)

    try:
        import_items_and_prices(lines, tables, tag="run", after_step=stop)
    except StopRequested:
        pass
    import_items_and_prices(lines, tables, tag="run")
    return tables.read("price_facts")
