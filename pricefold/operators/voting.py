"""Settling product attributes by votes from the feed history.

Every history row with an item code votes once per attribute for its whole
value, untrimmed and case-sensitive; NULL and '' are values too. Counting is
a partial aggregate, so the busiest item codes collapse map-side before any
shuffle. Winners are chosen with ``min`` over an ordering struct instead of a
window, which keeps the choice an aggregate as well.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricefold.functions.text import normal_form
from pricefold.schemas import ITEM_COLUMNS, VOTED_ATTRIBUTES


def votes(history: DataFrame, attributes=tuple(VOTED_ATTRIBUTES), keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (history row, attribute): ``item_code``, the columns ``keep``, ``attr, value``."""
    return (
        history.where(F.col("item_code").isNotNull())
        .select("item_code", *keep, *attributes)
        .unpivot(["item_code", *keep], list(attributes), "attr", "value")
    )


def value_frequency(history: DataFrame, attributes=tuple(VOTED_ATTRIBUTES), weight: str | None = None) -> DataFrame:
    """Votes per (item_code, attr, value) as ``n``. Each row counts once, or as often
    as its column ``weight`` says; a negative weight takes votes away."""
    cast = votes(history, attributes, (weight,) if weight else ())
    return cast.groupBy("item_code", "attr", "value").agg((F.sum(weight) if weight else F.count("*")).alias("n"))


def frequency_rank(frequencies: DataFrame) -> DataFrame:
    """``rnk`` = 1 + number of values of the same item and attribute with more votes.

    The window runs over aggregated counts, one partition per item and
    attribute holding its distinct values only.
    """
    w = Window.partitionBy("item_code", "attr").orderBy(F.desc("n"))
    return frequencies.withColumn("rnk", F.rank().over(w).cast("bigint"))


def tied_top_values(frequencies: DataFrame) -> DataFrame:
    """Every value whose count equals the top count of its item and attribute."""
    top = frequencies.groupBy("item_code", "attr").agg(F.max("n").alias("_top"))
    return (
        frequencies.join(top, ["item_code", "attr"])
        .where(F.col("n") == F.col("_top"))
        .select("item_code", "attr", "value", "n")
    )


def tie_break_order(value: Column, n: Column) -> Column:
    """Ascending order that puts the winner first: most votes, then a non-empty
    value before '' before NULL, then the smallest value in binary order."""
    klass = F.when(value.isNull(), 2).when(value == "", 1).otherwise(0)
    return F.struct((-n).alias("neg_n"), klass.alias("klass"), value.alias("value"), n.alias("n"))


def canonical_values(frequencies: DataFrame) -> DataFrame:
    """Exactly one winning value (and its count) per item code and attribute."""
    best = F.min(tie_break_order(F.col("value"), F.col("n")))
    return (
        frequencies.groupBy("item_code", "attr")
        .agg(best.alias("_w"))
        .select("item_code", "attr", F.col("_w.value").alias("value"), F.col("_w.n").alias("n"))
    )


def winners_by_code(frequencies: DataFrame, attributes=tuple(VOTED_ATTRIBUTES)) -> DataFrame:
    """One row per item code with a struct column per attribute: the winner, or
    NULL when the code has no votes for it. A NULL winner is a struct holding
    NULL, which tells it apart from no winner."""
    aggs = [
        F.min(F.when(F.col("attr") == a, tie_break_order(F.col("value"), F.col("n")))).alias(a) for a in attributes
    ]
    return frequencies.groupBy("item_code").agg(*aggs)


def update_item_attributes(items: DataFrame, winners: DataFrame, attributes=tuple(VOTED_ATTRIBUTES)) -> DataFrame:
    """Overwrite the given attributes of every ``items`` row whose code has a winner.

    Never inserts: codes known only to the history are dropped by the left
    join, and every ``items`` row (duplicates included) yields one row.
    The winner replaces the old value even when it is NULL or ''.
    """
    w = winners.select("item_code", *[F.col(a).alias(f"_w_{a}") for a in attributes])
    joined = items.join(w, "item_code", "left")

    def settled(c: str) -> Column:
        if c not in attributes:
            return F.col(c)
        won = F.col(f"_w_{c}")
        return F.when(won.isNotNull(), won["value"]).otherwise(F.col(c)).alias(c)

    return joined.select(*[settled(c) for c in ITEM_COLUMNS])


def enhance_items(items: DataFrame, history: DataFrame, attributes=tuple(VOTED_ATTRIBUTES)) -> DataFrame:
    """Items with each voted attribute set to its history winner: one history
    scan for all attributes, one join with ``items``."""
    return update_item_attributes(items, winners_by_code(value_frequency(history, attributes), attributes), attributes)


def name_variant_counts(frequencies: DataFrame) -> DataFrame:
    """Per item and attribute: distinct raw spellings, distinct normal forms and
    votes, ignoring NULL and ''. The normal form is computed once per distinct
    (item, attr, value), after aggregation."""
    spelled = frequencies.where(F.col("value").isNotNull() & (F.col("value") != ""))
    return (
        spelled.withColumn("form", normal_form(F.col("value")))
        .groupBy("item_code", "attr")
        .agg(
            F.count("*").alias("raw_variants"),
            F.count_distinct("form").alias("normalized_variants"),
            F.sum("n").alias("n_votes"),
        )
    )


def normalized_winner(frequencies: DataFrame) -> DataFrame:
    """Winner by votes pooled over spellings with one normal form.

    The winning form has the most pooled votes (ties to the smallest form);
    the reported spelling is the form's most voted raw value (ties to the
    smallest). NULL values and values whose form is empty do not vote.
    """
    formed = (
        frequencies.where(F.col("value").isNotNull())
        .withColumn("form", normal_form(F.col("value")))
        .where(F.col("form") != "")
    )
    per_form = formed.groupBy("item_code", "attr", "form").agg(
        F.sum("n").alias("n_votes"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"), F.col("n").alias("n"))).alias("_raw"),
    )
    best = F.min(F.struct((-F.col("n_votes")).alias("neg"), "form", "n_votes", "_raw"))
    return (
        per_form.groupBy("item_code", "attr")
        .agg(best.alias("_b"))
        .select(
            "item_code",
            "attr",
            F.col("_b.form").alias("normalized"),
            F.col("_b._raw.value").alias("value"),
            F.col("_b.n_votes").alias("n_votes"),
            F.col("_b._raw.n").alias("n_raw"),
        )
    )
