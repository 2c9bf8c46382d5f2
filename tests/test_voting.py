"""History votes: ties, NULL and '' winners, no inserts, normal forms."""

from pyspark.sql import functions as F
from pricefold.operators import voting
from pricefold.schemas import HISTORY_SCHEMA, ITEMS_SCHEMA


def history(spark, votes):
    """votes: (item_code, item_name); other attributes NULL. Made-up names."""
    rows = [("s", None, None, None, None, None, None, None, None, None, n, c, None) for c, n in votes]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def winners(spark, votes):
    freq = voting.value_frequency(history(spark, votes), ("item_name",))
    return {r.item_code: r.value for r in voting.canonical_values(freq).collect()}


def test_whole_values_case_sensitive(spark):
    assert winners(spark, [("1", "Milk"), ("1", "milk"), ("1", "milk")]) == {"1": "milk"}


def test_tie_break_and_tied_top_values(spark):
    votes = [("1", "b"), ("1", "a"), ("1", ""), ("1", None)]
    assert winners(spark, votes) == {"1": "a"}
    freq = voting.value_frequency(history(spark, votes), ("item_name",))
    assert sorted(voting.tied_top_values(freq).collect(), key=repr) and voting.tied_top_values(freq).count() == 4
    assert winners(spark, [("1", ""), ("1", None)]) == {"1": ""}


def test_null_winner_erases_and_nothing_is_inserted(spark):
    items = spark.createDataFrame(
        [("1", "old", "m", "c", "d"), ("2", "keep", "m", "c", "d"), ("1", "old", "m", "c", "d")], ITEMS_SCHEMA
    )
    hist = history(spark, [("1", None), ("1", None), ("1", "x"), ("3", "only-history")])
    out = voting.enhance_items(items, hist, ("item_name",)).collect()
    assert sorted((r.item_code, r.item_name) for r in out) == [("1", None), ("1", None), ("2", "keep")]


def test_normalized_winner_pools_spellings(spark):
    votes = [("1", "Milk "), ("1", "milk"), ("1", "MILK"), ("1", "water"), ("1", "water")]
    freq = voting.value_frequency(history(spark, votes), ("item_name",))
    row = voting.normalized_winner(freq).collect()[0]
    assert (row.normalized, row.n_votes, row.n_raw) == ("milk", 3, 1)
    assert row.value == "MILK"
    counts = voting.name_variant_counts(freq).collect()[0]
    assert (counts.raw_variants, counts.normalized_variants, counts.n_votes) == (4, 2, 5)


def test_enhance_is_independent_of_partitioning(spark):
    votes = [(str(i % 7), f"name{i % 3}") for i in range(200)]
    items = spark.createDataFrame([(str(i), "None", "None", "None", "None") for i in range(10)], ITEMS_SCHEMA)
    a = voting.enhance_items(items, history(spark, votes)).collect()
    b = voting.enhance_items(items.repartition(5), history(spark, votes).repartition(7, F.col("item_name"))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
