"""Audits of codes, names and delivery timeliness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.functions.codes import code_kind
from pricefold.functions.fields import seconds_between, snapshot_time
from pricefold.functions.text import fold_code
from pricefold.schemas import PLACEHOLDER
from pricefold.workspace import stored


def barcode_audit(items: DataFrame, rows: DataFrame) -> DataFrame:
    """Every known code (products and valid delivered rows) with its kind,
    whether the products table has it, and its delivered rows. One union and
    one aggregation instead of a full outer join."""
    known = items.where(F.col("item_code").isNotNull()).select(
        "item_code", F.lit(True).alias("_p"), F.lit(0).alias("_n")
    )
    seen = rows.where(F.col("item_code").isNotNull()).select(
        "item_code", F.lit(False).alias("_p"), F.lit(1).alias("_n")
    )
    return (
        known.unionByName(seen)
        .groupBy("item_code")
        .agg(F.bool_or("_p").alias("in_products"), F.sum("_n").cast("bigint").alias("n_price_rows"))
        .select("item_code", code_kind(F.col("item_code")).alias("kind"), "in_products", "n_price_rows")
    )


def code_variant_collisions(items: DataFrame, rows: DataFrame) -> DataFrame:
    """Folded codes (trimmed, upper-cased) that several raw codes share."""
    codes = (
        items.select("item_code").unionByName(rows.select("item_code")).where(F.col("item_code").isNotNull()).distinct()
    )
    return (
        codes.groupBy(fold_code(F.col("item_code")).alias("folded_code"))
        .agg(F.sort_array(F.collect_list("item_code")).alias("variants"))
        .withColumn("n_variants", F.size("variants").cast("bigint"))
        .where(F.col("n_variants") >= 2)
    )


def unnamed_products(items: DataFrame, rows: DataFrame, history: DataFrame) -> DataFrame:
    """Products still without a real name, with the feed and history rows that could name them."""
    unnamed = (
        items.where(F.col("item_name").isNull() | F.col("item_name").isin("", PLACEHOLDER))
        .select("item_code")
        .distinct()
    )
    feed = rows.groupBy("item_code").agg(F.count("*").alias("n_feed_rows"))
    hist = history.groupBy("item_code").agg(F.count("*").alias("n_history_rows"))
    zero = F.lit(0).cast("bigint")
    return (
        unnamed.join(feed, "item_code", "left")
        .join(hist, "item_code", "left")
        .select("item_code", F.coalesce("n_feed_rows", zero).alias("n_feed_rows"),
                F.coalesce("n_history_rows", zero).alias("n_history_rows"))
    )


def item_first_last_seen(history: DataFrame) -> DataFrame:
    """First and last snapshot, snapshots and rows of each code in the history."""
    return (
        history.where(F.col("item_code").isNotNull() & (F.col("item_code") != ""))
        .groupBy("item_code")
        .agg(
            F.min("snapshot").alias("first_snapshot"),
            F.max("snapshot").alias("last_snapshot"),
            F.count_distinct("snapshot").alias("n_snapshots"),
            F.count("*").alias("n_rows"),
        )
    )


def late_price_rows(rows: DataFrame, max_days: float = 7.0) -> DataFrame:
    """Valid rows whose update time is more than ``max_days`` older than their delivery."""
    lag = seconds_between(snapshot_time(F.col("snapshot")), F.col("price_update_date")) / 86400.0
    return (
        rows.where(F.col("price_update_date").isNotNull())
        .select("line_id", "snapshot", "chain_id", "store_id", "item_code", "price_update_date", lag.alias("lag_days"))
        .where(F.col("lag_days") > max_days)
    )


def chain_freshness(rows: DataFrame) -> DataFrame:
    """Per chain: valid rows, snapshots with rows, the last of them, the latest update time."""
    return (
        rows.where(F.col("chain_id").isNotNull())
        .groupBy("chain_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("snapshot").alias("n_snapshots"),
            F.max("snapshot").alias("last_snapshot"),
            F.max("price_update_date").alias("last_update"),
        )
    )


def snapshot_completeness(snapshots: DataFrame, rows: DataFrame) -> DataFrame:
    """Every (snapshot, chain) pair with its valid rows, 0 when the chain missed it.

    The counts are stored, so the lines are parsed once. The chain list (one entry
    per chain) is gathered from them into a single array by a scalar subquery and
    exploded per snapshot, so the grid needs no cross join.
    """
    valid = rows.where(F.col("chain_id").isNotNull())
    counts = stored(valid.groupBy("snapshot", "chain_id").agg(F.count("*").alias("_n")), "snapshot-counts")
    chains = counts.agg(F.sort_array(F.collect_set("chain_id"))).scalar()
    grid = snapshots.select("snapshot", F.explode(chains).alias("chain_id"))
    return (
        grid.join(counts, ["snapshot", "chain_id"], "left")
        .select("snapshot", "chain_id", F.coalesce("_n", F.lit(0).cast("bigint")).alias("n_rows"))
        .withColumn("present", F.col("n_rows") > 0)
    )


def price_update_latency(rows: DataFrame) -> DataFrame:
    """Per chain: how far update times lag their delivery, in whole seconds;
    nearest-rank median and 90th percentile, and the maximum."""
    latency = seconds_between(snapshot_time(F.col("snapshot")), F.col("price_update_date"))
    lat = (
        rows.where(F.col("chain_id").isNotNull() & F.col("price_update_date").isNotNull())
        .select("chain_id", latency.alias("latency"))
    )
    return lat.groupBy("chain_id").agg(
        F.count("*").alias("n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latency)").cast("bigint").alias("p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY latency)").cast("bigint").alias("p90"),
        F.max("latency").alias("max_latency"),
    )


def price_outliers(rows: DataFrame, factor: float = 3.0) -> DataFrame:
    """Valid rows priced more than ``factor`` times above or below their item's
    lower median price. The median is an exact aggregate whose state holds
    one counter per distinct price, so a busy item costs no more than its
    distinct prices. Both sides of the join are stored first: the lines are
    parsed once, and adaptive execution can split a busy item's rows."""
    priced = stored(
        rows.where(F.col("item_code").isNotNull() & F.col("item_price").isNotNull())
        .select("line_id", "item_code", "item_price"),
        "priced-rows",
    )
    medians = stored(
        priced.groupBy("item_code").agg(
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY item_price)").alias("median_price")
        ),
        "item-medians",
    )
    ratio = F.col("item_price") / F.col("median_price")
    return (
        priced.join(medians, "item_code")
        .where(F.col("median_price") > 0)
        .withColumn("ratio", ratio)
        .where((F.col("ratio") > factor) | (F.col("ratio") < 1.0 / factor))
        .select("line_id", "item_code", "item_price", "median_price", "ratio")
    )
