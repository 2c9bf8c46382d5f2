"""Bounded-memory summaries: distinct counts, heavy hitters and stored summaries of prices."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefold.operators.catalog import item_category
from pricefold.workspace import shared_dir


def approx_distinct(rows: DataFrame, group: str, column: str, lg_buckets: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct ``column`` values per ``group``.

    2^16 buckets give a relative standard error of about 0.4%, so an estimate
    within 2% is five errors away. Sketches of small groups stay small.
    """
    sketch = F.hll_sketch_agg(column, F.lit(lg_buckets))
    return rows.groupBy(group).agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_items"))


def _misra_gries(counters: int, column: str):
    """Per task: fold record batches into at most ``counters`` (value, count)
    pairs. Each count underestimates the truth by at most n_task / (counters + 1)
    (mergeable summaries, Agarwal et al. 2012). One extra row carries the
    task's number of records under a NULL value."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch[column]
            total += len(values)
            counts = values.value_counts(dropna=True)
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({"value": summary.index.astype(object), "count": summary.values.astype("int64")})
        out = pd.concat([out, pd.DataFrame({"value": [None], "count": [total]})], ignore_index=True)
        yield out

    return summarize


def heavy_hitters(rows: DataFrame, column: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values making up at least ``support`` of the rows, found in one pass.

    Each task keeps a Misra-Gries summary of about 1/error counters, so memory
    is bounded whatever the data; summaries are merged by summing. Merged
    counts undercount by at most ``error / 2`` of all rows, so every value at
    or above the support is reported, nothing below ``support - error`` is,
    and ``est_share`` is within ``error`` of the truth.
    """
    counters = int(2.0 / error)
    summary_schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.LongType())])
    summaries = rows.select(F.col(column).cast("string").alias(column)).where(F.col(column).isNotNull()).mapInPandas(
        _misra_gries(counters, column), summary_schema
    )
    # The merged summary has at most (tasks x counters) rows. Checkpointing it
    # to the shared folder makes the data pass happen once, and the total row
    # count is then read from the summary instead of from the data again.
    shared_dir(rows.sparkSession)
    merged = summaries.groupBy("value").agg(F.sum("count").alias("count")).checkpoint()
    total = merged.where(F.col("value").isNull()).agg(F.sum("count")).first()[0] or 0
    threshold = support - error / 2.0
    return (
        merged.where(F.col("value").isNotNull())
        .withColumn("est_share", F.col("count") / F.lit(max(total, 1)))
        .where(F.col("est_share") >= threshold)
        .select(F.col("value").alias(column), "est_share")
    )


def daily_price_summaries(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """One row for each ``day``, ``chain_id`` and ``category``: the number of prices and sketches of items and prices.

    Rows without a chain, price or time, and items without a category, are left out.
    Days are independent, so a new day's rows can be appended to those of earlier days.
    """
    known = prices.where("chain_id IS NOT NULL AND item_price IS NOT NULL AND price_update_date IS NOT NULL")
    return (
        known.select("item_code", "chain_id", "item_price", F.to_date("price_update_date").alias("day"))
        .join(item_category(categories), "item_code")
        .groupBy("day", "chain_id", "category")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("item_code", F.lit(15)).alias("items"),
            F.kll_sketch_agg_double("item_price", F.lit(800)).alias("prices"),
        )
    )


def drilldown(summaries: DataFrame) -> DataFrame:
    """Every combination of ``week_start``, ``chain_id`` and ``category``, with all coarser ones (NULL: all values), from :func:`daily_price_summaries`.

    The number of items has a standard error of about 0.6%; the median's rank is off by about half a percent of the rows.
    Days are merged into weeks first, so that few sketches are copied to the coarser groups.
    """
    keys = ["week_start", "chain_id", "category"]
    merged = [F.sum("n_rows").alias("n_rows"), F.hll_union_agg("items").alias("items"), F.kll_merge_agg_double("prices").alias("prices")]
    weeks = summaries.withColumn("week_start", F.to_date(F.date_trunc("week", "day"))).groupBy(*keys).agg(*merged)
    return weeks.cube(*keys).agg(*merged).where("n_rows > 0").select(
        *keys,
        "n_rows",
        F.hll_sketch_estimate("items").cast("double").alias("approx_items"),
        F.kll_sketch_get_quantile_double("prices", F.lit(0.5)).alias("approx_median"),
    )
