"""What a delivery adds: new item codes, price observations and stores.

All three are anti joins against the target table as it stood before the
run. None forces a broadcast: the existing side (``prices`` above all) grows
without bound, so the join strategy is left to the optimizer and adaptive
execution, which also splits skewed partitions of an anti join.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.schemas import (
    ITEM_ATTRIBUTES,
    ITEM_COLUMNS,
    PLACEHOLDER,
    PRICE_COLUMNS,
    PRICE_KEY,
    STORE_FIELDS,
    STORE_KEY,
)


def with_item_code(rows: DataFrame) -> DataFrame:
    """Price rows that carry an item code."""
    return rows.where(F.col("item_code").isNotNull())


def distinct_item_codes(rows: DataFrame, keep=()) -> DataFrame:
    """Each non-NULL code once, with the columns ``keep``. Partial aggregation collapses hot codes map-side."""
    return with_item_code(rows).select("item_code", *keep).distinct()


def new_item_codes(rows: DataFrame, items: DataFrame, keep=()) -> DataFrame:
    """Distinct codes of the delivery that ``items`` lacks (exact comparison), once for each value of the columns ``keep``."""
    return distinct_item_codes(rows, keep).join(items.select("item_code"), "item_code", "left_anti")


def placeholder_items(codes: DataFrame) -> DataFrame:
    """``items`` rows for new codes: every attribute holds the placeholder text."""
    return codes.select("item_code", *[F.lit(PLACEHOLDER).alias(c) for c in ITEM_ATTRIBUTES]).select(*ITEM_COLUMNS)


def project_prices(rows: DataFrame, keep=("line_id",)) -> DataFrame:
    keep = [c for c in keep if c in rows.columns]
    return rows.select(*keep, *PRICE_COLUMNS)


def _key_condition(left: DataFrame, right: DataFrame, key: list[str], null_safe: bool):
    pairs = [(left[c].eqNullSafe(right[c]) if null_safe else left[c] == right[c]) for c in key]
    return reduce(lambda a, b: a & b, pairs)


def new_prices(rows: DataFrame, prices: DataFrame, null_safe: bool = False, keep=("line_id",)) -> DataFrame:
    """Delivered price rows (with a code) whose key ``prices`` lacks.

    The key is (chain_id, store_id, item_code, price_update_date); price and
    sub-chain are not part of it. With ordinary equality a NULL key part
    matches nothing, so such a row is new on every run; ``null_safe`` makes
    NULL match NULL instead. Repeats of a new key are all kept. ``keep`` names
    columns to return besides those of the prices table.
    """
    feed = project_prices(with_item_code(rows), keep).alias("feed")
    known = prices.select(*PRICE_KEY).alias("known")
    if null_safe:
        joined = feed.join(known, _key_condition(feed, known, PRICE_KEY, True), "left_anti")
    else:
        joined = feed.join(known, PRICE_KEY, "left_anti")
    return joined.select(*feed.columns)


def within_times_of(prices: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``prices`` that can share a key with ``rows``: those within their range of
    update times, and those without a time. The range is found first, so that it
    reaches the scan as a plain filter; ``rows`` should be cheap to read twice."""
    when = F.col("price_update_date")
    # As text: a time without a zone must not pass through the session's zone.
    first, last = rows.agg(F.min(when).cast("string"), F.max(when).cast("string")).first()
    if first is None:
        return prices.where(when.isNull())
    bounds = [F.lit(t).cast("timestamp_ntz") for t in (first, last)]
    return prices.where(when.isNull() | when.between(*bounds))


def dedupe_new_prices(candidates: DataFrame) -> DataFrame:
    """One row per distinct key of the candidates (NULLs group together).

    The other columns come from a single candidate, the one with the
    smallest ``line_id``; ``n_seen`` counts the candidates of the key.
    The aggregate is partial, so a key repeated many times costs no skew.
    """
    rest = [c for c in PRICE_COLUMNS if c not in PRICE_KEY]
    picked = F.min_by(F.struct(*rest), F.col("line_id"))
    return (
        candidates.groupBy(*PRICE_KEY)
        .agg(picked.alias("_row"), F.count("*").alias("n_seen"))
        .select(*PRICE_KEY, *[F.col("_row")[c].alias(c) for c in rest], "n_seen")
    )


def store_rows_with_key(rows: DataFrame) -> DataFrame:
    return rows.dropna(subset=STORE_KEY)


def new_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Store rows with both key parts whose (chain_id, store_id) ``stores`` lacks."""
    keep = [c for c in ["line_id", "snapshot"] if c in rows.columns]
    return (
        store_rows_with_key(rows)
        .join(stores.select(*STORE_KEY), STORE_KEY, "left_anti")
        .select(*keep, *STORE_FIELDS)
    )


def first_listing_wins(candidates: DataFrame, key: list[str] = STORE_KEY) -> DataFrame:
    """Keep, per key, every candidate row of the earliest snapshot listing it.

    Implemented as an aggregate of the earliest snapshot per key joined back,
    so repeats inside that snapshot all stay and no window sorts a hot key.
    """
    first = candidates.groupBy(*key).agg(F.min("snapshot").alias("_first"))
    return candidates.join(first, key).where(F.col("snapshot") == F.col("_first")).drop("_first")
