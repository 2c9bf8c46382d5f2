"""Jobs over one delivery's lines: routing, parsing, quarantine and deltas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.operators import deltas, feeds, prices, reliability, repair, stores, voting
from pricefold.plans import inputs
from pricefold.plans.importer import target_tables
from pricefold.sources.tables import ParquetTables
from pricefold.workspace import run_dir, stored


def price_files_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: its price files, their lines and blank lines."""
    return feeds.price_files_per_snapshot(inputs.price_lines(spark, data_dir))


def store_file_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one store file the store import reads from each snapshot."""
    return stores.store_file_choice(inputs.store_lines(spark, data_dir))


def strict_price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid price rows of every price file, typed."""
    return feeds.strict_price_rows(inputs.price_lines(spark, data_dir))


def malformed_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected non-blank price lines with the reason, as written to a quarantine table."""
    return stored(feeds.malformed_price_lines(inputs.price_lines(spark, data_dir)), "quarantine")


def repair_rejected_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected price lines with the prices that can be recovered from them.

    Written in folders by ``status``: the price import can add the rows under
    'repaired', the others stay in quarantine.
    """
    rows = repair.repaired_price_lines(feeds.malformed_price_lines(inputs.price_lines(spark, data_dir)))
    path = run_dir(spark, "repaired-lines")
    rows.write.partitionBy("status").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def strict_store_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid store rows of every store file."""
    return feeds.strict_store_rows(inputs.store_lines(spark, data_dir))


def lenient_history_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank price line as history columns, bad values as NULL."""
    return feeds.lenient_history_rows(inputs.price_lines(spark, data_dir))


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, valid, malformed and incomplete lines per price file."""
    return feeds.file_quality_report(inputs.price_lines(spark, data_dir))


def valid_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.strict_price_rows(inputs.price_lines(spark, data_dir))


def chosen_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = inputs.store_lines(spark, data_dir)
    return stores.chosen_store_rows(feeds.strict_store_rows(lines), stores.store_file_choice(lines))


def new_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the delivery that the products table lacks."""
    return deltas.new_item_codes(valid_price_rows(spark, data_dir), inputs.table(spark, data_dir, "product_dim"))


def _new_prices(spark: SparkSession, data_dir: str, null_safe: bool) -> DataFrame:
    # The lines are parsed once; only known prices of the delivery's time range are read.
    rows = stored(deltas.project_prices(deltas.with_item_code(valid_price_rows(spark, data_dir))), "delivered-prices")
    known = deltas.within_times_of(inputs.table(spark, data_dir, "price_facts"), rows)
    return deltas.new_prices(rows, known, null_safe)


def new_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered price rows whose key the prices table lacks."""
    return _new_prices(spark, data_dir, null_safe=False)


def import_prices_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """New price rows when NULL key parts match NULL."""
    return _new_prices(spark, data_dir, null_safe=True)


def import_prices_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """New price rows, one per key with the number of times it was seen."""
    return deltas.dedupe_new_prices(new_prices(spark, data_dir))


def new_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows of the chosen files whose key the store table lacks."""
    return deltas.new_stores(chosen_store_rows(spark, data_dir), inputs.table(spark, data_dir, "store_dim"))


def store_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each store across deliveries, with validity ranges."""
    tables = ParquetTables(spark, run_dir(spark, "store-versions"), {"store_versions": stores.VERSIONS_SCHEMA})
    observations = stores.store_observations(chosen_store_rows(spark, data_dir))
    tables.replace("store_versions", stores.merge_store_versions(tables.read("store_versions"), observations), "merge")
    return tables.read("store_versions")


def store_dim_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store version table after merging the latest delivery, with what became of each version."""
    lines = inputs.store_lines(spark, data_dir)
    choice = stores.store_file_choice(lines)
    latest = choice.agg(F.max("snapshot")).first()[0]
    delivered = stores.chosen_store_rows(feeds.strict_store_rows(lines.where(F.col("snapshot") == latest)), choice)
    tables = ParquetTables(
        spark, run_dir(spark, "store-delivery"), {"store_versions": stores.MERGED_VERSIONS_SCHEMA},
        {"store_versions": f"{data_dir}/store_versions.parquet"},
    )
    merged = stores.merge_store_delivery(tables.read("store_versions"), stores.store_observations(delivered), latest)
    tables.replace("store_versions", merged, f"merge-{latest}")
    return tables.read("store_versions")


def rebuild_prices_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prices table rebuilt from the history, this delivery and the old table, then switched to."""
    tables = target_tables(spark, data_dir, "rebuild-prices")
    rebuilt = prices.rebuilt_prices(
        inputs.table(spark, data_dir, "feed_history"), valid_price_rows(spark, data_dir), tables.read("price_facts")
    )
    tables.replace("price_facts", rebuilt, "rebuild")
    return tables.read("price_facts")


def history_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting.value_frequency(inputs.table(spark, data_dir, "feed_history"))


def value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """History votes per item code, attribute and value."""
    return history_votes(spark, data_dir)


def frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote counts ranked within each item and attribute."""
    return voting.frequency_rank(history_votes(spark, data_dir))


def tied_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value with the top vote count, ties included."""
    return voting.tied_top_values(history_votes(spark, data_dir))


def canonical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One winning value per item code and attribute."""
    return voting.canonical_values(history_votes(spark, data_dir))


def name_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and normalized spellings per item and attribute."""
    return voting.name_variant_counts(history_votes(spark, data_dir))


def normalized_name_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winners by votes pooled over spellings with one normal form."""
    return voting.normalized_winner(history_votes(spark, data_dir))


def update_item_attribute(spark: SparkSession, data_dir: str, column: str = "item_name") -> DataFrame:
    """Products with one column set to its history winner (no inserts)."""
    frequencies = voting.value_frequency(inputs.table(spark, data_dir, "feed_history"), (column,))
    winners = voting.winners_by_code(frequencies, (column,))
    return voting.update_item_attributes(inputs.table(spark, data_dir, "product_dim"), winners, (column,))


def product_values_by_chain_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product attributes settled by chains weighed by their reliability; the weights are stored beside them."""
    values, weights = reliability.reliable_values(inputs.table(spark, data_dir, "feed_history"))
    stored(weights, "chain-weights")
    return values
