"""The wide price table for dashboards, brought up to date after each delivery.

A delivery adds prices and renames some products, stores and chains. Only rows with a
new name and added prices are put together again; all others are copied as they are.
The new version of the table is switched to when it is complete.
"""

from pyspark.sql import DataFrame, SparkSession

from pricefold.operators import catalog
from pricefold.plans import inputs
from pricefold.plans.history import full_refresh, seeded_history
from pricefold.plans.importer import appended_rows, target_tables
from pricefold.sources.tables import ParquetTables
from pricefold.workspace import run_dir, stored

TABLE = "dashboard_prices"


def update_dashboard(published: ParquetTables, added: DataFrame, before: dict[str, DataFrame], after: dict[str, DataFrame], tag: str) -> DataFrame:
    """Bring the published table from the lookups ``before`` to those ``after``, with the ``added`` prices.

    Returns each distinct row whose number changed, with ``copies``: how many more (or, below 0, fewer) there are.
    """
    rows = catalog.with_renamed(published.read(TABLE, exclude_tag=tag), before, after)
    outdated = stored(rows.where("renamed").drop("renamed"), "outdated")
    prices = added.select("chain_id", "store_id", "item_code", "price_update_date", "item_price")
    fresh = stored(catalog.dashboard_prices(outdated.select(*prices.columns).unionByName(prices), after), "fresh")
    published.replace(TABLE, rows.where("NOT renamed").drop("renamed").unionByName(fresh), tag)
    return catalog.changed_copies(outdated, fresh)


def publish_dashboard_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a whole delivery changes in the published dashboard table."""
    tables = target_tables(spark, data_dir, "dashboard")
    categories = inputs.table(spark, data_dir, "item_categories")

    def lookups() -> dict[str, DataFrame]:
        return catalog.dashboard_lookups(tables.read("product_dim"), tables.read("store_dim"), categories)

    before = lookups()
    wide = catalog.dashboard_prices(tables.read("price_facts"), before)
    published = ParquetTables(spark, run_dir(spark, "dashboard"), {TABLE: wide.schema})
    published.append(TABLE, wide, "start")
    history = seeded_history(spark, data_dir, "dashboard-history")
    full_refresh(inputs.price_lines(spark, data_dir), inputs.store_lines(spark, data_dir), tables, history, "delivery")
    return update_dashboard(published, appended_rows(tables, "price_facts", "delivery"), before, lookups(), "delivery")
