"""Price trends and periods of steady prices, fitted to whole series.

Simple indices compare an item with its own price on a base day and so lose every
item that was not sold then. Here each item has a level of its own and each day an
effect that all items of a category share; both are fitted together, so products may
come and go without moving the index.
"""

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricefold.operators.catalog import item_category
from pricefold.operators.prices import SERIES, series_points

#: Items whose equations one task adds up at a time.
ITEMS_PER_PART = 50_000
_ITEMS_AT_ONCE = 2048


def log_day_prices(prices: DataFrame) -> DataFrame:
    """``item_code, day, y``: the logarithm of an item's mean price of each day, where it is above 0."""
    timed = prices.where("item_price IS NOT NULL AND price_update_date IS NOT NULL")
    daily = timed.groupBy("item_code", F.to_date("price_update_date").alias("day")).agg(F.avg("item_price").alias("p"))
    return daily.where("p > 0").select("item_code", "day", F.ln("p").alias("y"))


def day_equations(rows: pd.DataFrame) -> pd.DataFrame:
    """The least-squares equations of one category's days, with the items' levels eliminated.

    One row: the days, how often two days share an item (weighed by the item's
    number of days), how many items each day has, and the right-hand side.
    """
    days, day = np.unique(rows["day"].to_numpy(), return_inverse=True)
    order = np.argsort(pd.factorize(rows["item_code"])[0], kind="stable")
    item = np.sort(pd.factorize(rows["item_code"])[0])
    day, y = day[order], rows["y"].to_numpy()[order]
    times = np.bincount(item)
    shared = np.zeros((len(days), len(days)))
    for start in range(0, len(times), _ITEMS_AT_ONCE):
        own = slice(*np.searchsorted(item, [start, start + _ITEMS_AT_ONCE]))
        sold = np.zeros((min(_ITEMS_AT_ONCE, len(times) - start), len(days)))
        sold[item[own] - start, day[own]] = 1
        shared += (sold / times[start : start + _ITEMS_AT_ONCE, None]).T @ sold
    above_mean = y - (np.bincount(item, y) / times)[item]
    return pd.DataFrame({
        "category": [rows["category"].iloc[0]], "days": [list(days)], "shared": [shared.ravel()],
        "n_items": [np.bincount(day)], "excess": [np.bincount(day, above_mean)],
    })


def day_effects(days: list, shared: np.ndarray, n_items: np.ndarray, excess: np.ndarray, base_day: datetime.date) -> dict[int, float]:
    """The effect of each day that is linked to ``base_day`` through shared items, by the day's place; that of the base day is 0."""
    if base_day not in days:
        return {}
    base = days.index(base_day)
    linked = np.arange(len(days)) == base
    while (more := linked | (shared[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = more
    others = np.flatnonzero(linked & (np.arange(len(days)) != base))
    equations = np.diag(n_items.astype(float)) - shared
    effects = np.linalg.solve(equations[np.ix_(others, others)], excess[others]) if len(others) else []
    return {base: 0.0} | dict(zip(others.tolist(), np.asarray(effects).tolist(), strict=True))


def category_price_trend(prices: DataFrame, categories: DataFrame, base_day: datetime.date) -> DataFrame:
    """``category, day, n_items, index``: each category's price level relative to ``base_day`` (100), from all its items.

    The logarithm of an item's price on a day is modelled as the item's level plus
    the day's effect, by least squares over all pairs of item and day. A day is
    comparable with the base day if items link them, directly or through other
    days; other days, and categories without a price on the base day, have no row.
    """
    points = log_day_prices(prices).join(item_category(categories), "item_code")
    sizes = points.groupBy("category").agg(F.approx_count_distinct("item_code").alias("items"))
    parts = F.greatest(F.lit(1), F.ceil(F.col("items") / ITEMS_PER_PART))
    dealt = points.join(sizes, "category").withColumn("part", F.pmod(F.xxhash64("item_code"), parts))
    fields = "category string, days array<date>, shared array<double>, n_items array<long>, excess array<double>"
    equations = dealt.select("category", "part", "item_code", "day", "y").groupBy("category", "part").applyInPandas(day_equations, fields)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        days = sorted({d for own in rows["days"] for d in own})
        shared, n_items, excess = np.zeros((len(days), len(days))), np.zeros(len(days), np.int64), np.zeros(len(days))
        for row in rows.itertuples():
            at = np.searchsorted(np.array(days), np.array(list(row.days)))
            shared[np.ix_(at, at)] += np.reshape(row.shared, (len(at), len(at)))
            n_items[at] += row.n_items
            excess[at] += row.excess
        effects = day_effects(days, shared, n_items, excess, base_day)
        found = [(rows["category"].iloc[0], days[d], n_items[d], 100 * np.exp(effect)) for d, effect in sorted(effects.items())]
        return pd.DataFrame(found, columns=["category", "day", "n_items", "index"])

    # A category has one row for each 50,000 of its items.
    return equations.groupBy("category").applyInPandas(solve, "category string, day date, n_items long, index double")


def cheapest_division(y: np.ndarray, penalty: float) -> list[int]:
    """Where the periods of a series begin if squared deviations from their means plus ``penalty`` for each are least.

    Every start is tried for the last period, but those that can't be best for any
    later end are dropped on the way.
    """
    sums, squares = np.append(0, np.cumsum(y)), np.append(0, np.cumsum(y * y))
    best, last = np.zeros(len(y) + 1), np.zeros(len(y) + 1, int)
    starts = np.zeros(0, int)
    for end in range(1, len(y) + 1):
        starts = np.append(starts, end - 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = best[starts] + np.maximum(spread, 0)
        last[end] = starts[costs.argmin()]
        best[end] = costs.min() + penalty
        starts = starts[costs <= best[end] + 1e-12]
    begins, end = [], len(y)
    while end:
        end = int(last[end])
        begins.append(end)
    return begins[::-1]


def price_level_periods(prices: DataFrame) -> DataFrame:
    """``item_code, start_day, end_day, n_days, level``: the periods in which an item kept its price level.

    A new period must explain more than daily noise does: it costs twice the noise's
    variance (half the mean squared step between neighbouring days) times the
    logarithm of the number of days, and 0.0001 at least. Days without a price are skipped.
    """

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        y, days = rows["y"].to_numpy(), rows["day"].tolist()
        noise = (np.diff(y) ** 2).mean() / 2 if len(y) > 1 else 0.0
        level = y - y.mean()  # keeps the sums of squares small
        begins = cheapest_division(level, max(2 * noise * np.log(len(y)), 1e-4))
        bounds = list(zip(begins, [*begins[1:], len(y)], strict=True))
        found = [(rows["item_code"].iloc[0], days[a], days[b - 1], b - a, float(np.exp(y[a:b].mean()))) for a, b in bounds]
        return pd.DataFrame(found, columns=["item_code", "start_day", "end_day", "n_days", "level"])

    fields = "item_code string, start_day date, end_day date, n_days long, level double"
    return log_day_prices(prices).groupBy("item_code").applyInPandas(divide, fields)


def chain_inflation(prices: DataFrame, days: int = 28) -> DataFrame:
    """``chain_id, day, n_series, index``: each chain's prices in force on a day relative to those ``days`` days before (100).

    The index is the geometric mean over all of the chain's series with a price above 0
    on both days. A price stays in force until the series' next one. Each series says only
    when its ratio changes; the sums of these changes, added up over the days, give every
    day's index, so no series is spelled out day by day.
    """
    points = series_points(prices).groupBy(*SERIES, F.to_date("price_update_date").alias("day")).agg(
        F.max_by("price", "price_update_date").alias("price")
    )
    level = F.struct(F.when(F.col("price") > 0, F.ln("price")).alias("y"))
    unknown = F.lit(None).cast("struct<y:double>")
    now = points.select(*SERIES, "day", level.alias("now"), unknown.alias("then"))
    then = points.select(*SERIES, F.date_add("day", days).alias("day"), unknown.alias("now"), level.alias("then"))
    so_far = Window.partitionBy(*SERIES).orderBy("day")
    ratio = F.last("now", True).over(so_far)["y"] - F.last("then", True).over(so_far)["y"]
    ratios = (
        now.unionByName(then).groupBy(*SERIES, "day").agg(F.max("now").alias("now"), F.max("then").alias("then"))
        .withColumn("ratio", ratio).withColumn("before", F.lag("ratio").over(so_far))
    )
    changes = ratios.groupBy("chain_id", "day").agg(
        F.sum(F.coalesce("ratio", F.lit(0.0)) - F.coalesce("before", F.lit(0.0))).alias("more"),
        F.sum(F.col("ratio").isNotNull().cast("long") - F.col("before").isNotNull().cast("long")).alias("joined"),
    )
    by_day = Window.partitionBy("chain_id").orderBy("day")
    last_day = F.lit(points.agg(F.max("day")).first()[0]).cast("date")
    until = F.least(F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last_day), last_day)
    sums = changes.select("chain_id", "day", F.sum("joined").over(by_day).alias("n_series"), F.sum("more").over(by_day).alias("logs"), until.alias("until"))
    return sums.where("n_series > 0 AND day <= until").select(
        "chain_id", F.explode(F.sequence("day", "until")).alias("day"), "n_series", (100 * F.exp(F.col("logs") / F.col("n_series"))).alias("index")
    )
