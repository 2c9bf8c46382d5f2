"""Report jobs over a data folder: prices, catalog, categories, audits and sketches."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.functions.text import normal_form
from pricefold.operators import audits, catalog, feeds, graphs, prices, rivalry, similarity, sketches, trends, voting
from pricefold.plans import inputs
from pricefold.workspace import stored

# Base day of the category price index.
INDEX_BASE_DAY = datetime.date(2025, 11, 1)


def _prices(spark, d):
    return inputs.table(spark, d, "price_facts")


def _valid(spark, d):
    return feeds.strict_price_rows(inputs.price_lines(spark, d))


def latest_price_per_store_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current price of every item in every store."""
    return prices.latest_prices(_prices(spark, data_dir))


def price_dispersion_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each item's current price varies across stores."""
    return prices.price_dispersion(_prices(spark, data_dir))


def chain_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains' current price level against the all-store mean of each item."""
    return prices.chain_price_index(_prices(spark, data_dir))


def item_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stores and number of chains listing each item."""
    return prices.item_availability(_prices(spark, data_dir))


def basket_cost_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of the 20 most widely stocked items in every store."""
    return prices.basket_cost(_prices(spark, data_dir))


def cheapest_chain_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain charging least on average for items sold by several chains."""
    return prices.cheapest_chain(_prices(spark, data_dir))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a store's price for an item."""
    return prices.price_change_events(_prices(spark, data_dir))


def price_change_rate_by_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of a chain's store-item series whose price changed."""
    return prices.price_change_rate(_prices(spark, data_dir))


def price_series_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price of each item across stores."""
    return prices.price_series_per_item(_prices(spark, data_dir))


def promotion_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of a store's prices clearly below the item's regular price there."""
    return prices.promotion_periods(_prices(spark, data_dir))


def price_vs_previous_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered price against the last earlier price the table held."""
    return prices.previous_known_price(_valid(spark, data_dir), _prices(spark, data_dir))


def duplicate_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price keys stored more than once and how their prices disagree."""
    return prices.duplicate_price_keys(_prices(spark, data_dir))


def unknown_store_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores with prices but no store row."""
    return prices.unknown_store_prices(_prices(spark, data_dir), inputs.table(spark, data_dir, "store_dim"))


def assortment_overlap_between_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard overlap of every two chains' item ranges."""
    return prices.assortment_overlap(_prices(spark, data_dir))


def manufacturer_listing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manufacturers by share of store listings."""
    return catalog.manufacturer_listing_share(_prices(spark, data_dir), inputs.table(spark, data_dir, "product_dim"))


def manufacturer_rank_by_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten manufacturers of each chain by items listed, ties included."""
    return catalog.manufacturer_rank_by_chain(_prices(spark, data_dir), inputs.table(spark, data_dir, "product_dim"))


def category_daily_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price index per category relative to the base day."""
    return catalog.category_daily_price_index(
        _prices(spark, data_dir), inputs.table(spark, data_dir, "item_categories"), INDEX_BASE_DAY
    )


def category_price_trend_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's price trend from all its products, also those that come and go."""
    return trends.category_price_trend(_prices(spark, data_dir), inputs.table(spark, data_dir, "item_categories"), INDEX_BASE_DAY)


def price_level_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each product's price level changed, apart from daily noise."""
    return trends.price_level_periods(_prices(spark, data_dir))


def category_trend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean price per category with subtotals."""
    return catalog.category_trend_rollup(_prices(spark, data_dir), inputs.table(spark, data_dir, "item_categories"))


def chain_store_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and items by chain, sub-chain and store with subtotals."""
    return catalog.chain_store_rollup(_prices(spark, data_dir))


def chain_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price over every combination of chain and category."""
    return catalog.chain_category_cube(_prices(spark, data_dir), inputs.table(spark, data_dir, "item_categories"))


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per category."""
    return catalog.approx_price_quartiles(_prices(spark, data_dir), inputs.table(spark, data_dir, "item_categories"))


def barcode_check_digit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind of every known item code (EAN-13, bad check digit, internal, other)."""
    return audits.barcode_audit(inputs.table(spark, data_dir, "product_dim"), _valid(spark, data_dir))


def item_code_variant_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that differ only by case or surrounding white space."""
    return audits.code_variant_collisions(inputs.table(spark, data_dir, "product_dim"), _valid(spark, data_dir))


def unnamed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products without a real name and the data available to name them."""
    return audits.unnamed_products(
        inputs.table(spark, data_dir, "product_dim"),
        _valid(spark, data_dir),
        inputs.table(spark, data_dir, "feed_history"),
    )


def item_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last appearance of each code in the history."""
    return audits.item_first_last_seen(inputs.table(spark, data_dir, "feed_history"))


def late_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows more than a week older than their delivery."""
    return audits.late_price_rows(_valid(spark, data_dir))


def chain_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How recent and regular each chain's valid publications are."""
    return audits.chain_freshness(_valid(spark, data_dir))


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which chains delivered valid prices in which snapshots."""
    lines = inputs.price_lines(spark, data_dir)
    snapshots = feeds.price_files_per_snapshot(lines).select("snapshot")
    return audits.snapshot_completeness(snapshots, feeds.strict_price_rows(lines))


def price_update_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far update times lag the deliveries carrying them, per chain."""
    return audits.price_update_latency(_valid(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered prices more than three times off their item's median."""
    return audits.price_outliers(_valid(spark, data_dir))


def approx_distinct_items_per_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct items per chain, without exact distinct counting."""
    rows = _valid(spark, data_dir).where(F.col("chain_id").isNotNull() & F.col("item_code").isNotNull())
    return sketches.approx_distinct(rows, "chain_id", "item_code")


def approx_heavy_item_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item codes on at least 1% of delivered rows, in one bounded-memory pass."""
    rows = _valid(spark, data_dir).where(F.col("item_code").isNotNull())
    return sketches.heavy_hitters(rows, "item_code", support=0.01, error=0.001)


def item_code_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes a chain publishes under one internal item id, grouped transitively."""
    rows = _valid(spark, data_dir).where(
        F.col("chain_id").isNotNull() & F.col("item_id").isNotNull() & F.col("item_code").isNotNull()
    )
    return graphs.grouped_members(rows, "item_code", ["chain_id", "item_id"]).select(
        "item_code", F.col("group_member").alias("group_code"), "group_size"
    )


def manufacturer_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manufacturer spellings linked through the items they were given for."""
    history = inputs.table(spark, data_dir, "feed_history")
    spellings = (
        history.where(F.col("item_code").isNotNull() & F.col("manufacture_name").isNotNull())
        .select("item_code", "manufacture_name")
        .distinct()
        .withColumn("form", normal_form(F.col("manufacture_name")))
        .where(F.col("form") != "")
    )
    return graphs.grouped_members(spellings, "form", ["item_code"]).select(
        "form", F.col("group_member").alias("group_form"), "group_size"
    )


def near_duplicate_item_names(spark: SparkSession, data_dir: str, threshold: float = 0.85) -> DataFrame:
    """Pairs of codes whose settled names are nearly the same (3-gram Jaccard)."""
    freq = voting.value_frequency(inputs.table(spark, data_dir, "feed_history"), ("item_name",))
    names = (
        voting.canonical_values(freq)
        .where(F.col("value").isNotNull() & ~F.col("value").isin("", "None"))
        .select("item_code", normal_form(F.col("value")).alias("form"))
    )
    return similarity.similar_pairs(names, "item_code", "form", threshold).select(
        F.col("key_a").alias("code_a"), F.col("key_b").alias("code_b"), "similarity"
    )


def price_history_per_item_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """A product's daily price in each chain, for the price-over-time view."""
    return catalog.price_history_per_item_chain(_prices(spark, data_dir))


def manufacturer_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean item price per manufacturer, to follow competing manufacturers."""
    return catalog.manufacturer_price_trend(_prices(spark, data_dir), inputs.table(spark, data_dir, "product_dim"))


def price_follow_rate_between_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each chain repeats another's price moves within a week."""
    return prices.price_follow_rate(_prices(spark, data_dir))


def category_price_spread_by_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chain's current price level above the cheapest chain, per category."""
    return catalog.category_price_spread(_prices(spark, data_dir), inputs.table(spark, data_dir, "item_categories"))


def publish_dashboard_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide price table that dashboards read, as written."""
    names = ("product_dim", "store_dim", "item_categories")
    lookups = catalog.dashboard_lookups(*[inputs.table(spark, data_dir, n) for n in names])
    return stored(catalog.dashboard_prices(_prices(spark, data_dir), lookups), "dashboard-prices")


def drilldown_from_stored_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows, items and median price by week, chain and category, answered from stored daily summaries alone."""
    summaries = sketches.daily_price_summaries(_prices(spark, data_dir), inputs.table(spark, data_dir, "item_categories"))
    return sketches.drilldown(stored(summaries, "price-summaries"))


def manufacturer_price_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manufacturers by how often their items undercut others on the same shelf."""
    names = ("feed_history", "item_categories")
    return rivalry.manufacturer_price_strength(_prices(spark, data_dir), *[inputs.table(spark, data_dir, n) for n in names])


def chain_inflation_over_four_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each chain's prices in force rose or fell over the last 28 days, for every day."""
    return trends.chain_inflation(_prices(spark, data_dir))
