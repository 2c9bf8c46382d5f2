"""Manufacturers, categories and drill-down rollups over the prices table.

One item code can be on a large share of all rows. Prices are therefore summed up
per item before they meet the item's category or manufacturer, so that no raw rows
are shuffled to a busy code. Where rows must stay, the small side is stored first:
joins of two plain scans are those whose skewed partitions adaptive execution splits.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefold.operators.prices import current_prices
from pricefold.schemas import PLACEHOLDER
from pricefold.workspace import stored


def manufacturer_of_code(items: DataFrame) -> DataFrame:
    """Per item code, the smallest real manufacturer name among its product rows
    (NULL, '' and the placeholder do not count)."""
    real = F.col("manufacture_name").isNotNull() & ~F.col("manufacture_name").isin("", PLACEHOLDER)
    return items.groupBy("item_code").agg(F.min(F.when(real, F.col("manufacture_name"))).alias("manufacturer"))


def manufacturer_listing_share(prices: DataFrame, items: DataFrame) -> DataFrame:
    """Manufacturers by share of store listings (distinct chain, store, item)."""
    listings = (
        prices.where(F.col("chain_id").isNotNull() & F.col("store_id").isNotNull())
        .select("chain_id", "store_id", "item_code")
        .distinct()
    )
    total = listings.agg(F.count("*")).scalar()
    return (
        listings.join(manufacturer_of_code(items), "item_code", "left")
        .groupBy("manufacturer")
        .agg(F.count_distinct("item_code").alias("n_items"), F.count("*").alias("n_listings"))
        .withColumn("share", F.col("n_listings") / total)
    )


def manufacturer_rank_by_chain(prices: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """Each chain's manufacturers ranked by distinct items listed; ranks up to
    ``top``, ties included. The rank filter lets Spark keep only the top rows
    of each chain before the window's sort."""
    carried = prices.where(F.col("chain_id").isNotNull()).select("chain_id", "item_code").distinct()
    made = manufacturer_of_code(items).where(F.col("manufacturer").isNotNull())
    counts = carried.join(made, "item_code").groupBy("chain_id", "manufacturer").agg(F.count("*").alias("n_items"))
    w = Window.partitionBy("chain_id").orderBy(F.desc("n_items"))
    return counts.withColumn("rnk", F.rank().over(w).cast("bigint")).where(F.col("rnk") <= top)


def item_category(categories: DataFrame) -> DataFrame:
    """Per item code, its category trimmed and lower-cased; the smallest if several."""
    return categories.groupBy("item_code").agg(F.min(F.lower(F.trim("category"))).alias("category")).where(
        F.col("category").isNotNull()
    )


def price_sums(prices: DataFrame, *keys) -> DataFrame:
    """Sum ``_sum`` and number ``_n`` of the prices for each item and ``keys``."""
    return prices.groupBy("item_code", *keys).agg(F.sum("item_price").alias("_sum"), F.count("*").alias("_n"))


def mean_price():
    """Mean over all rows behind :func:`price_sums`."""
    return (F.sum("_sum") / F.sum("_n")).alias("avg_price")


def category_daily_price_index(prices: DataFrame, categories: DataFrame, base_day: datetime.date) -> DataFrame:
    """Per category and day, 100 x mean over items of (day price / base-day price),
    an item's day price being the mean of its prices that day."""
    timed = prices.where(F.col("item_price").isNotNull() & F.col("price_update_date").isNotNull())
    day_price = (
        timed.groupBy("item_code", F.to_date("price_update_date").alias("day"))
        .agg(F.avg("item_price").alias("p"))
        .join(item_category(categories), "item_code")
    )
    base = day_price.where(F.col("day") == F.lit(base_day)).where(F.col("p") > 0).select(
        "item_code", F.col("p").alias("base_p")
    )
    return (
        day_price.join(base, "item_code")
        .groupBy("category", "day")
        .agg(F.count("*").alias("n_items"), (F.avg(F.col("p") / F.col("base_p")) * 100).alias("index"))
    )


def category_trend_rollup(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Weekly mean price per category, with category subtotals and a grand total."""
    timed = prices.where(F.col("item_price").isNotNull() & F.col("price_update_date").isNotNull())
    week = F.to_date(F.date_trunc("week", "price_update_date")).alias("week_start")
    rows = price_sums(timed, week).join(item_category(categories), "item_code")
    level = F.when(F.grouping_id() == 0, "week").when(F.grouping_id() == 1, "category").otherwise("all")
    return rows.rollup("category", "week_start").agg(
        F.sum("_n").alias("n_rows"), mean_price(), level.alias("level")
    ).select("level", "category", "week_start", "n_rows", "avg_price")


def chain_store_rollup(prices: DataFrame) -> DataFrame:
    """Row and item counts by chain, sub-chain and store with every subtotal.
    ``level`` (3 down to 0) tells a subtotal from a NULL in the data."""
    gid = F.grouping_id()
    level = F.when(gid == 0, 3).when(gid == 1, 2).when(gid == 3, 1).otherwise(0)
    return prices.rollup("chain_id", "sub_chain_id", "store_id").agg(
        level.alias("level"), F.count("*").alias("n_rows"), F.count_distinct("item_code").alias("n_items")
    ).select("level", "chain_id", "sub_chain_id", "store_id", "n_rows", "n_items")


def chain_category_cube(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Mean price and rows over every combination of chain and category."""
    priced = prices.where(F.col("chain_id").isNotNull() & F.col("item_price").isNotNull())
    rows = price_sums(priced, "chain_id").join(item_category(categories), "item_code")
    return rows.cube("chain_id", "category").agg(
        (F.grouping("chain_id") == 0).alias("by_chain"),
        (F.grouping("category") == 0).alias("by_category"),
        F.sum("_n").alias("n_rows"),
        mean_price(),
    ).select("by_chain", "by_category", "chain_id", "category", "n_rows", "avg_price")


def approx_price_quartiles(prices: DataFrame, categories: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of stored prices per category from a mergeable quantile sketch
    (rank error at most n / accuracy); n_rows is exact."""
    known = stored(item_category(categories), "item-categories")
    rows = prices.where(F.col("item_price").isNotNull()).select("item_code", "item_price").join(known, "item_code")
    q = F.percentile_approx("item_price", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("category").agg(F.count("*").alias("n_rows"), q.alias("_q")).select(
        "category", "n_rows", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


def price_history_per_item_chain(prices: DataFrame) -> DataFrame:
    """A product's daily price per chain: rows, stores and min / mean / max price."""
    return (
        prices.where(F.col("chain_id").isNotNull() & F.col("item_price").isNotNull()
                     & F.col("price_update_date").isNotNull())
        .groupBy("item_code", "chain_id", F.to_date("price_update_date").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("store_id").alias("n_stores"),
            F.min("item_price").alias("min_price"),
            F.avg("item_price").alias("avg_price"),
            F.max("item_price").alias("max_price"),
        )
    )


def manufacturer_price_trend(prices: DataFrame, items: DataFrame) -> DataFrame:
    """Weekly mean price per manufacturer with each item weighted equally: the
    mean over its items of each item's mean price that week."""
    timed = prices.where(F.col("item_price").isNotNull() & F.col("price_update_date").isNotNull())
    made = manufacturer_of_code(items).where(F.col("manufacturer").isNotNull())
    week = F.to_date(F.date_trunc("week", "price_update_date")).alias("week_start")
    return price_sums(timed, week).join(made, "item_code").groupBy("manufacturer", "week_start").agg(
        F.count("*").alias("n_items"),
        F.sum("_n").alias("n_rows"),
        F.avg(F.col("_sum") / F.col("_n")).alias("avg_item_price"),
    )


def category_price_spread(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category and chain, how far the chain's current prices lie above the cheapest chain.

    An item counts once, however many stores sell it, and only where two or more
    chains do: 100 means cheapest on every item, 110 means 10% dearer on average.
    """
    of_item = Window.partitionBy("item_code")
    compared = (
        current_prices(prices).groupBy("item_code", "chain_id").agg(F.avg("price").alias("_avg"))
        .withColumns({"_low": F.min("_avg").over(of_item), "_chains": F.count("*").over(of_item)})
        .where((F.col("_chains") >= 2) & (F.col("_low") > 0))
    )
    return compared.join(item_category(categories), "item_code").groupBy("category", "chain_id").agg(
        F.count("*").alias("n_items"), (100 * F.avg(F.col("_avg") / F.col("_low"))).alias("spread_index")
    )


def smallest_real(column: str):
    """The smallest value of a group that is neither NULL, empty nor the placeholder."""
    return F.min(F.when(~F.col(column).isin("", PLACEHOLDER), F.col(column))).alias(column)


DASHBOARD_COLUMNS = [
    "chain_id", "chain_name", "store_id", "store_name", "store_city", "item_code", "item_name",
    "manufacture_name", "manufacture_country", "category", "price_update_date", "item_price",
]


def dashboard_lookups(items: DataFrame, store: DataFrame, categories: DataFrame) -> dict[str, DataFrame]:
    """What the dashboard table says about products, places and chains: one stored row for each key.

    Product names and category are put together first: one join on the item code.
    """
    named = items.groupBy("item_code").agg(*[smallest_real(c) for c in ("item_name", "manufacture_name", "manufacture_country")])
    products = named.unionByName(item_category(categories), allowMissingColumns=True).groupBy("item_code").agg(
        *[F.max(c).alias(c) for c in ("item_name", "manufacture_name", "manufacture_country", "category")]
    )
    places = store.groupBy("chain_id", "store_id").agg(smallest_real("store_name"), smallest_real("store_city"))
    chains = store.groupBy("chain_id").agg(smallest_real("chain_name"))
    return {"products": stored(products, "products"), "places": stored(places, "stores"), "chains": stored(chains, "chains")}


LOOKUP_KEYS = {"products": ["item_code"], "places": ["chain_id", "store_id"], "chains": ["chain_id"]}


def dashboard_prices(prices: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Every price row with the names of its product, store, chain and category; no row is lost or multiplied."""
    wide = prices.select("chain_id", "store_id", "item_code", "price_update_date", "item_price")
    for name, keys in LOOKUP_KEYS.items():
        wide = wide.join(lookups[name], keys, "left")
    return wide.select(*DASHBOARD_COLUMNS)


def with_renamed(wide: DataFrame, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Dashboard rows with ``renamed``: whether the lookups say something else about the row's product, place or chain now.

    The keys that changed are stored, so that the result can be read twice without comparing the lookups again.
    """
    renamed = F.lit(False)
    for name, keys in LOOKUP_KEYS.items():
        old, new = before[name], after[name].select(*before[name].columns)
        said = old.withColumn("_now", F.lit(False)).union(new.withColumn("_now", F.lit(True)))
        on_one_side = said.groupBy(*old.columns).agg((F.min("_now") == F.max("_now")).alias("_one")).where("_one")
        changed = on_one_side.select(*keys).distinct()
        wide = wide.join(stored(changed.withColumn(f"_{name}", F.lit(True)), f"renamed-{name}"), keys, "left")
        renamed = renamed | F.col(f"_{name}").isNotNull()
    return wide.select(*DASHBOARD_COLUMNS, renamed.alias("renamed"))


def changed_copies(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that two tables of the same columns hold in different numbers, with ``copies``: the number after less that before."""
    both = before.withColumn("copies", F.lit(-1)).unionByName(after.withColumn("copies", F.lit(1)))
    return both.groupBy(*before.columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")
