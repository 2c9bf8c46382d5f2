"""Analytics over the prices table.

A *series* is one store's prices for one item: (chain_id, store_id,
item_code). Aggregations are partial, so repeated rows and busy items
collapse before a shuffle; windows run only over per-series points, whose
length is the number of distinct update times of one store and item.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefold.schemas import PRICE_COLUMNS, PRICE_KEY
from pricefold.workspace import stored

SERIES = ["chain_id", "store_id", "item_code"]


def latest_prices(prices: DataFrame) -> DataFrame:
    """Per series, its greatest update time, the rows at that time, their
    smallest non-NULL price and number of distinct non-NULL prices.

    Two aggregations instead of a window: rows per (series, time) first,
    then the latest time per series picked with ``max`` over a struct.
    """
    at_time = (
        prices.where(F.col("chain_id").isNotNull() & F.col("store_id").isNotNull()
                     & F.col("price_update_date").isNotNull())
        .groupBy(*SERIES, "price_update_date")
        .agg(F.count("*").alias("n"), F.min("item_price").alias("p"), F.count_distinct("item_price").alias("k"))
    )
    latest = F.max(F.struct("price_update_date", "n", "p", "k"))
    return (
        at_time.groupBy(*SERIES)
        .agg(latest.alias("_l"))
        .select(
            *SERIES,
            F.col("_l.price_update_date").alias("latest_update"),
            F.col("_l.n").alias("n_at_latest"),
            F.col("_l.p").alias("price"),
            F.col("_l.k").alias("n_prices"),
        )
    )


def current_prices(prices: DataFrame) -> DataFrame:
    """Latest prices that are not NULL: the store's current price of the item.

    One aggregation: the greatest pair of time and negated price is the smallest
    price at the latest time, as NULL sorts below every number.
    """
    complete = F.col("chain_id").isNotNull() & F.col("store_id").isNotNull() & F.col("price_update_date").isNotNull()
    latest = F.max(F.struct("price_update_date", (-F.col("item_price")).alias("low")))
    return (
        prices.where(complete).groupBy(*SERIES).agg(latest.alias("_l"))
        .select(*SERIES, F.col("_l.price_update_date").alias("latest_update"), (-F.col("_l.low")).alias("price"))
        .where(F.col("price").isNotNull())
    )


def price_dispersion(prices: DataFrame) -> DataFrame:
    """Spread of each item's current price across stores."""
    return current_prices(prices).groupBy("item_code").agg(
        F.count("*").alias("n_stores"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.stddev_pop("price").alias("std_price"),
    ).withColumn("cv", F.when(F.col("mean_price") != 0, F.col("std_price") / F.col("mean_price")))


def chain_price_index(prices: DataFrame) -> DataFrame:
    """100 x mean of (store's current price / the item's mean current price over
    all stores) per chain, over items whose mean is positive."""
    current = current_prices(prices)
    reference = current.groupBy("item_code").agg(F.avg("price").alias("ref"))
    return (
        current.join(reference, "item_code")
        .where(F.col("ref") > 0)
        .groupBy("chain_id")
        .agg(F.count("*").alias("n_obs"), (F.avg(F.col("price") / F.col("ref")) * 100).alias("index"))
    )


def listed_stores(prices: DataFrame) -> DataFrame:
    return prices.where(F.col("chain_id").isNotNull() & F.col("store_id").isNotNull())


def item_availability(prices: DataFrame) -> DataFrame:
    """Stores and chains listing each item, and its share of all stores."""
    listed = listed_stores(prices)
    n_all = listed.select("chain_id", "store_id").distinct().agg(F.count("*")).scalar()
    return (
        listed.select("item_code", "chain_id", "store_id")
        .distinct()
        .groupBy("item_code")
        .agg(F.count("*").alias("n_stores"), F.count_distinct("chain_id").alias("n_chains"))
        .withColumn("store_share", F.col("n_stores") / n_all)
    )


def basket_cost(prices: DataFrame, size: int = 20) -> DataFrame:
    """Cost per store of the ``size`` most widely stocked items (ties to the
    smaller code). The basket has at most ``size`` codes, so broadcasting it
    is bounded; it picks the rows before any of them is shuffled."""
    basket = item_availability(prices).orderBy(F.desc("n_stores"), "item_code").limit(size).select("item_code")
    return (
        current_prices(prices.join(F.broadcast(basket), "item_code", "left_semi"))
        .groupBy("chain_id", "store_id")
        .agg(F.count("*").alias("n_found"), F.sum("price").alias("basket_cost"))
    )


def cheapest_chain(prices: DataFrame) -> DataFrame:
    """For items sold by two or more chains: the chain with the lowest mean
    current price (ties to the smaller chain id) and the high/low spread."""
    per_chain = current_prices(prices).groupBy("item_code", "chain_id").agg(F.avg("price").alias("avg"))
    low = F.min(F.struct("avg", "chain_id"))
    return (
        per_chain.groupBy("item_code")
        .agg(F.count("*").alias("n_chains"), low.alias("_low"), F.max("avg").alias("_high"))
        .where(F.col("n_chains") >= 2)
        .select(
            "item_code",
            "n_chains",
            F.col("_low.chain_id").alias("cheapest_chain"),
            F.col("_low.avg").alias("cheapest_avg"),
            F.when(F.col("_low.avg") != 0, F.col("_high") / F.col("_low.avg")).alias("spread"),
        )
    )


def series_points(prices: DataFrame) -> DataFrame:
    """Per series and distinct update time, the smallest price among its rows;
    rows missing a series part, the time or the price are left out."""
    return (
        prices.where(F.col("chain_id").isNotNull() & F.col("store_id").isNotNull()
                     & F.col("price_update_date").isNotNull() & F.col("item_price").isNotNull())
        .groupBy(*SERIES, "price_update_date")
        .agg(F.min("item_price").alias("price"))
    )


def price_change_events(prices: DataFrame) -> DataFrame:
    """Every time a series' price differs from its price at the previous time."""
    w = Window.partitionBy(*SERIES).orderBy("price_update_date")
    return (
        series_points(prices)
        .withColumn("old_price", F.lag("price").over(w))
        .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
        .select(*SERIES, "price_update_date", "old_price", F.col("price").alias("new_price"))
    )


def price_change_rate(prices: DataFrame) -> DataFrame:
    """Per chain and day: series with a point that day, changes that day, and their ratio."""
    day = F.to_date("price_update_date")
    w = Window.partitionBy(*SERIES).orderBy("price_update_date")
    points = series_points(prices).withColumn("_prev", F.lag("price").over(w))
    changed = F.col("_prev").isNotNull() & (F.col("_prev") != F.col("price"))
    return (
        points.groupBy("chain_id", day.alias("day"))
        .agg(
            F.count_distinct("store_id", "item_code").alias("n_series"),
            F.count_if(changed).alias("n_changes"),
        )
        .withColumn("change_rate", F.col("n_changes") / F.col("n_series"))
    )


def price_series_per_item(prices: DataFrame) -> DataFrame:
    """Daily price summary of each item across all stores."""
    return (
        prices.where(F.col("item_price").isNotNull() & F.col("price_update_date").isNotNull())
        .groupBy("item_code", F.to_date("price_update_date").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("chain_id", "store_id").alias("n_stores"),
            F.min("item_price").alias("min_price"),
            F.max("item_price").alias("max_price"),
            F.avg("item_price").alias("avg_price"),
        )
    )


def promotion_periods(prices: DataFrame, discount: float = 0.95) -> DataFrame:
    """Runs of consecutive times at which a series is priced below ``discount``
    times its regular price (the price held at most of its times, ties to the
    higher price)."""
    points = series_points(prices)
    regular = (
        points.groupBy(*SERIES, "price")
        .agg(F.count("*").alias("_times"))
        .groupBy(*SERIES)
        .agg(F.max(F.struct("_times", "price")).alias("_r"))
        .select(*SERIES, F.col("_r.price").alias("regular_price"))
    )
    w = Window.partitionBy(*SERIES).orderBy("price_update_date")
    promo = F.col("price") < F.lit(discount) * F.col("regular_price")
    # Consecutive promotional times share the difference of these two row numbers.
    by_kind = Window.partitionBy(*SERIES, "_promo").orderBy("price_update_date")
    marked = (
        points.join(regular, SERIES)
        .withColumn("_promo", promo)
        .withColumn("_run", F.row_number().over(w) - F.row_number().over(by_kind))
    )
    return (
        marked.where("_promo")
        .groupBy(*SERIES, "_run")
        .agg(
            F.min("price_update_date").alias("start"),
            F.max("price_update_date").alias("end"),
            F.count("*").alias("n_times"),
            F.min("price").alias("min_price"),
            F.first("regular_price").alias("regular_price"),
        )
        .drop("_run")
    )


def previous_known_price(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """As-of join: for each delivered row, the prices table's latest time for
    its series strictly before the row's time, and the smallest non-NULL
    price at that time.

    The answer depends only on (series, time), so the window runs over
    distinct points of both sides, however often a row repeats: a delivered
    point sorts before a table point of the same time, so a running ``last``
    sees strictly earlier table points only. The answers are then joined back
    to the delivered rows on (series, time).
    """
    keys = SERIES + ["price_update_date"]
    complete = (
        F.col("chain_id").isNotNull() & F.col("store_id").isNotNull()
        & F.col("item_code").isNotNull() & F.col("price_update_date").isNotNull()
    )
    point_type = "struct<t:timestamp_ntz,p:double>"
    known = (
        prices.where(complete)
        .groupBy(*keys)
        .agg(F.min("item_price").alias("_kp"))
        .select(*keys, F.lit(1).alias("_side"),
                F.struct(F.col("price_update_date").alias("t"), F.col("_kp").alias("p")).alias("_known"))
    )
    # Stored, as the rows are read twice and parsing them costs more than reading them back.
    delivered = stored(rows.where(complete).select("line_id", *keys, "item_price"), "delivered-prices")
    asked = delivered.select(*keys).distinct().select(
        *keys, F.lit(0).alias("_side"), F.lit(None).cast(point_type).alias("_known")
    )
    w = Window.partitionBy(*SERIES).orderBy("price_update_date", "_side").rowsBetween(Window.unboundedPreceding, 0)
    answers = (
        asked.unionByName(known)
        .withColumn("_prev", F.last("_known", ignorenulls=True).over(w))
        .where(F.col("_side") == 0)
        .select(*keys, "_prev")
    )
    return delivered.join(answers, keys).select(
        "line_id", *keys, "item_price",
        F.col("_prev.t").alias("prev_update"),
        F.col("_prev.p").alias("prev_price"),
        (F.col("item_price") - F.col("_prev.p")).alias("change"),
    )


def duplicate_price_keys(prices: DataFrame) -> DataFrame:
    """Keys stored more than once, with how their prices disagree."""
    key = ["chain_id", "store_id", "item_code", "price_update_date"]
    return (
        prices.groupBy(*key)
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("item_price").alias("n_prices"),
            F.min("item_price").alias("min_price"),
            F.max("item_price").alias("max_price"),
        )
        .where(F.col("n") > 1)
    )


def unknown_store_prices(prices: DataFrame, store: DataFrame) -> DataFrame:
    """Stores with prices but no row in the store table (exact key match)."""
    return (
        listed_stores(prices)
        .join(store.select("chain_id", "store_id"), ["chain_id", "store_id"], "left_anti")
        .groupBy("chain_id", "store_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("item_code").alias("n_items"),
            F.max("price_update_date").alias("last_update"),
        )
    )


def assortment_overlap(prices: DataFrame) -> DataFrame:
    """Jaccard overlap of the item ranges of every two chains.

    Items are first grouped by the exact set of chains carrying them; chain
    pairs are then emitted once per distinct set, not once per item, and
    summed. The list of chains, bounded by the number of chains, gives the
    pairs with nothing in common.
    """
    carried = prices.where(F.col("chain_id").isNotNull()).select("chain_id", "item_code").distinct()
    sizes = carried.groupBy("chain_id").agg(F.count("*").alias("n"))
    patterns = (
        carried.groupBy("item_code")
        .agg(F.sort_array(F.collect_list("chain_id")).alias("chains"))
        .groupBy("chains")
        .agg(F.count("*").alias("items"))
    )

    def pairs(chains: Column) -> Column:
        return F.flatten(
            F.transform(
                chains,
                lambda a: F.transform(
                    F.filter(chains, lambda b: b > a), lambda b: F.struct(a.alias("chain_a"), b.alias("chain_b"))
                ),
            )
        )

    common = (
        patterns.select(F.explode(pairs(F.col("chains"))).alias("p"), "items")
        .groupBy(F.col("p.chain_a").alias("chain_a"), F.col("p.chain_b").alias("chain_b"))
        .agg(F.sum("items").alias("n_common"))
    )
    all_pairs = sizes.agg(F.sort_array(F.collect_list("chain_id")).alias("chains")).select(
        F.explode(pairs(F.col("chains"))).alias("p")
    ).select("p.chain_a", "p.chain_b")
    a = sizes.select(F.col("chain_id").alias("chain_a"), F.col("n").alias("n_a"))
    b = sizes.select(F.col("chain_id").alias("chain_b"), F.col("n").alias("n_b"))
    return (
        all_pairs.join(common, ["chain_a", "chain_b"], "left")
        .join(a, "chain_a")
        .join(b, "chain_b")
        .select(
            "chain_a", "chain_b", "n_a", "n_b",
            F.coalesce("n_common", F.lit(0).cast("bigint")).alias("n_common"),
        )
        .withColumn("jaccard", F.col("n_common") / (F.col("n_a") + F.col("n_b") - F.col("n_common")))
    )


def price_follow_rate(prices: DataFrame, days: int = 7) -> DataFrame:
    """How often one chain repeats another's price move on an item within ``days`` days.

    A chain moves an item up or down on a day when any of its stores does, however
    many do. Moves are made distinct first, so the windows over an item hold at most
    its chains times its days. Chain pairs are formed once per distinct set of chains,
    not once per move.
    """
    previous = F.lag("price").over(Window.partitionBy(*SERIES).orderBy("price_update_date"))
    marks = (
        series_points(prices)
        .withColumn("_up", F.when(F.col("price") != previous, F.col("price") > previous))
        # Points without a move only tell that the chain sells the item: one row is enough.
        .select("chain_id", "item_code", "_up",
                F.when(F.col("_up").isNotNull(), F.unix_date(F.to_date("price_update_date"))).alias("_day"))
        .distinct()
    )
    soon_after = Window.partitionBy("item_code", "_up").orderBy("_day").rangeBetween(1, days)
    moves = (
        marks.withColumn("_sellers", F.sort_array(F.collect_set("chain_id").over(Window.partitionBy("item_code"))))
        .where(F.col("_up").isNotNull())
        .withColumn("_followers", F.sort_array(F.collect_set("chain_id").over(soon_after)))
        .groupBy(F.col("chain_id").alias("leader"), "_sellers", "_followers")
        .agg(F.count("*").alias("_n"))
    )
    followed = F.when(F.array_contains("_followers", F.col("follower")), F.col("_n")).otherwise(0)
    return (
        moves.withColumn("follower", F.explode("_sellers"))
        .where(F.col("follower") != F.col("leader"))
        .groupBy("leader", "follower")
        .agg(F.sum("_n").alias("n_moves"), F.sum(followed).alias("n_followed"))
        .withColumn("follow_rate", F.col("n_followed") / F.col("n_moves"))
    )


def rebuilt_prices(history: DataFrame, rows: DataFrame, prices: DataFrame) -> DataFrame:
    """The prices table made anew from every observation: one row per key.

    ``history`` and ``rows`` carry their ``snapshot``; ``prices`` ranks before all of
    them. A key's price is that of the latest snapshot with a price for it, the
    smallest if that snapshot has several; the other columns come from one
    observation with that price. Empty ids and codes count as NULL, NULL key parts
    are equal, and header lines that were loaded as rows are left out. One partial
    aggregation by key, so repeats collapse before the shuffle.
    """
    published = history.select("snapshot", *PRICE_COLUMNS).unionByName(rows.select("snapshot", *PRICE_COLUMNS))
    seen = published.withColumn("_published", F.lit(True)).unionByName(
        prices.select(F.lit(None).cast("string").alias("snapshot"), *PRICE_COLUMNS, F.lit(False).alias("_published"))
    )
    texts = ["chain_id", "sub_chain_id", "store_id", "item_id", "item_code"]
    seen = seen.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts}).where(F.col("item_code") != "item_code")
    rest = [c for c in PRICE_COLUMNS if c not in PRICE_KEY]
    best = F.max(F.struct(
        F.col("item_price").isNotNull().alias("priced"), F.col("_published"), F.col("snapshot"),
        (-F.col("item_price")).alias("low"), *rest,
    ))
    made = seen.groupBy(*PRICE_KEY).agg(best.alias("_best"))
    return made.select(*[F.col(c) if c in PRICE_KEY else F.col("_best")[c].alias(c) for c in PRICE_COLUMNS])
