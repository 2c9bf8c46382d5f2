"""Vote counts behind product names, kept up to date as deliveries are loaded.

The table ``name_votes`` holds signed changes of counts; their sum is the number of
votes. A load appends only the difference between the snapshot's new history rows and
those they replace. It is appended before the history changes and carries the load's
tag: a load that stops anywhere is run again with the same tag and counts once.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefold.operators import feeds, voting
from pricefold.plans import inputs
from pricefold.plans.history import reload_history, seeded_history
from pricefold.plans.importer import appended_rows
from pricefold.sources.history import HistoryTable
from pricefold.sources.lines import by_snapshot
from pricefold.sources.tables import ParquetTables
from pricefold.workspace import run_dir

VALUE = ["item_code", "attr", "value"]
SCHEMAS = {
    "name_votes": T.StructType([*(T.StructField(c, T.StringType()) for c in VALUE), T.StructField("n", T.LongType())]),
    "changed_winners": T.StructType([T.StructField(c, T.StringType()) for c in ("item_code", "attr", "old_value", "value")]),
}


def summed(changes: DataFrame, *sums: str) -> DataFrame:
    """``changes`` added up for each value. Rows move once, to their item and attribute, so that
    winners can be chosen from the result without moving them again."""
    return changes.repartition("item_code", "attr").groupBy(*VALUE).agg(*[F.sum(c).alias(c) for c in sums])


def current_votes(tables: ParquetTables, exclude_tag: str | None = None) -> DataFrame:
    """``item_code, attr, value, n``: all values with votes."""
    return summed(tables.read("name_votes", exclude_tag), "n").where("n > 0")


def votes_before_and_after(before: DataFrame, change: DataFrame) -> DataFrame:
    """Votes of each value as ``old`` and, once ``change`` is added, as ``n``. Both inputs may hold signed changes."""
    return summed(before.withColumn("old", F.col("n")).unionByName(change.withColumn("old", F.lit(0).cast("long"))), "old", "n")


def changed_winners(counts: DataFrame) -> DataFrame:
    """Items and attributes whose winning value by the votes ``n`` differs from that by the votes ``old``.

    An attribute that gains its first vote or loses its last one is listed too, with NULL for the missing winner.
    """

    def winner(n: str):
        return F.min(F.when(F.col(n) > 0, voting.tie_break_order(F.col("value"), F.col(n))))

    won = counts.groupBy("item_code", "attr").agg(winner("old").alias("was"), winner("n").alias("now"))
    same = F.col("was.value").eqNullSafe(F.col("now.value")) & (F.col("was").isNull() == F.col("now").isNull())
    return won.where(~same).select("item_code", "attr", F.col("was.value").alias("old_value"), F.col("now.value").alias("value"))


def load_with_votes(price_lines: DataFrame, history: HistoryTable, tables: ParquetTables, tag: str, after_step=None,
                    fold: bool = False) -> None:
    """Load the lines' snapshots into the history, each replacing its earlier load, and bring the votes up to date.

    Lists the winners that changed in ``changed_winners``. ``tag`` names the load. Loading
    the same snapshots again, under any tag, changes nothing. ``fold`` then replaces all changes
    by their sums, as ``fold_votes`` does, but from the sums that the winners were chosen
    from; use it when no other load has stopped part-way.
    """

    def count(new: DataFrame, replaced: DataFrame) -> None:
        signed = new.withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1)))
        tables.append("name_votes", voting.value_frequency(signed, weight="sign").where("n <> 0"), tag)
        if after_step:
            after_step("name_votes")

    # Lines are parsed once, into the history's files; votes are counted from those.
    reload_history(price_lines, history, before_switch=count)
    counts = votes_before_and_after(tables.read("name_votes", exclude_tag=tag), appended_rows(tables, "name_votes", tag))
    if fold:
        counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    tables.append("changed_winners", changed_winners(counts), tag)
    if after_step:
        after_step("changed_winners")
    if fold:
        tables.replace("name_votes", counts.where("n > 0"), f"{tag}-folded")
        counts.unpersist()


def fold_votes(tables: ParquetTables, tag: str) -> None:
    """Replace the changes of all finished loads by their sums, so that reads stay short after many loads."""
    tables.replace("name_votes", current_votes(tables), tag)


def with_winners(votes: DataFrame) -> DataFrame:
    """``votes`` with ``is_winner``, true for the one value that settles the item's attribute."""
    best = F.min(voting.tie_break_order(F.col("value"), F.col("n"))).over(Window.partitionBy("item_code", "attr"))
    return votes.withColumn("is_winner", F.col("value").eqNullSafe(best["value"]))


def maintain_name_votes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vote table after the delivery's snapshots were loaded one by one on top of the history's votes."""
    history = seeded_history(spark, data_dir, "name-votes")
    tables = ParquetTables(spark, run_dir(spark, "name-votes"), SCHEMAS)
    tables.append("name_votes", voting.value_frequency(history.read()), "start")
    lines = feeds.price_file_lines(inputs.price_lines(spark, data_dir))
    for snapshot, delivered in by_snapshot(lines, run_dir(spark, "price-lines")).items():
        load_with_votes(delivered, history, tables, f"load-{snapshot}", fold=True)
    return with_winners(current_votes(tables))
