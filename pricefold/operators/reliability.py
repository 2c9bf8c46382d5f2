"""Settling product attributes by how reliable each chain proves to be.

A plain vote lets a chain with many stores outvote the others, mistakes included.
Here every chain has one claim for each item and attribute, and a weight for each
attribute: the share of its claims that agree with what the weighted claims of all
chains settle on. Values and weights are found in turns until neither changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.functions.text import normal_form
from pricefold.schemas import VOTED_ATTRIBUTES
from pricefold.workspace import stored

START_WEIGHT = 1000
MOST_ROUNDS = 20
ITEM = ["item_code", "attr"]


def chain_votes(history: DataFrame, attributes=tuple(VOTED_ATTRIBUTES)) -> DataFrame:
    """``item_code, attr, chain_id, form, value, n``: votes of each chain by spelling, with the spelling's normal form."""
    rows = history.where("item_code IS NOT NULL AND chain_id IS NOT NULL").select("item_code", "chain_id", *attributes)
    cast = rows.unpivot(["item_code", "chain_id"], list(attributes), "attr", "value").where("value IS NOT NULL")
    counted = cast.groupBy(*ITEM, "chain_id", "value").agg(F.count("*").alias("n"))
    return counted.withColumn("form", normal_form(F.col("value"))).where("form <> ''")


def chain_claims(votes: DataFrame) -> DataFrame:
    """``item_code, attr, chain_id, form``: the form with most of a chain's votes, the smallest if several."""
    pooled = votes.groupBy(*ITEM, "chain_id", "form").agg(F.sum("n").alias("n"))
    best = pooled.groupBy(*ITEM, "chain_id").agg(F.min(F.struct(-F.col("n"), "form")).alias("best"))
    return best.select(*ITEM, "chain_id", F.col("best.form").alias("form"))


def settled_forms(claims: DataFrame, weights: DataFrame) -> DataFrame:
    """``item_code, attr, form, chains``: the claimed form whose chains weigh most, the smallest if several."""
    weighed = claims.join(weights, ["attr", "chain_id"]).groupBy(*ITEM, "form").agg(F.sum("weight").alias("weight"), F.collect_list("chain_id").alias("chains"))
    best = weighed.groupBy(*ITEM).agg(F.min(F.struct(-F.col("weight"), "form", "chains")).alias("best"))
    return best.select(*ITEM, "best.form", "best.chains")


def reliable_values(history: DataFrame, attributes=tuple(VOTED_ATTRIBUTES)) -> tuple[DataFrame, DataFrame]:
    """The settled values, ``item_code, attr, normalized, value, n_chains``, and each chain's ``attr, chain_id, weight``.

    ``value`` is the most frequent spelling of the settled form for that item, the
    smallest if several. A chain's weight is 1000 * (right + 1) / (shared + 2): of
    the items that other chains name too, how many it names as settled. Stops when
    no weight changes, since values then can't change either, or after 20 rounds.
    """
    votes = stored(chain_votes(history, attributes), "chain-votes")
    claims = chain_claims(votes)
    # Where all chains agree, no weight can change the outcome: such items only count once, up front.
    agreed = claims.groupBy(*ITEM).agg(F.count("*").alias("n_chains"), F.min("form").alias("form"), F.max("form").alias("other"))
    claims = stored(claims.join(agreed.select(*ITEM, "n_chains", F.expr("form <> other").alias("contested")), ITEM), "claims")
    shared = F.count_if(F.col("n_chains") > 1)
    certain = F.count_if((F.col("n_chains") > 1) & ~F.col("contested"))
    counts = claims.groupBy("attr", "chain_id").agg(shared.alias("shared"), certain.alias("certain")).collect()  # chains times attributes
    contested = stored(claims.where("contested").select(*ITEM, "chain_id", "form"), "contested-claims")

    spark = history.sparkSession
    weights = {(r.attr, r.chain_id): START_WEIGHT for r in counts}
    for _ in range(MOST_ROUNDS):
        known = spark.createDataFrame([(*key, weight) for key, weight in weights.items()], "attr string, chain_id string, weight long")
        forms = stored(settled_forms(contested, known), "settled-forms")
        right = forms.select("attr", F.explode("chains").alias("chain_id")).groupBy("attr", "chain_id").agg(F.count("*").alias("n"))
        won = {(r.attr, r.chain_id): r.n for r in right.collect()}
        before, weights = weights, {
            (r.attr, r.chain_id): 1000 * (r.certain + won.get((r.attr, r.chain_id), 0) + 1) // (r.shared + 2) for r in counts
        }
        if weights == before:
            break

    clear = claims.where("NOT contested").groupBy(*ITEM).agg(F.min("form").alias("form"), F.count("*").alias("n_chains"))
    truths = clear.unionByName(forms.select(*ITEM, "form", F.size("chains").cast("long").alias("n_chains")))
    spelled = votes.groupBy(*ITEM, "form", "value").agg(F.sum("n").alias("n")).groupBy(*ITEM, "form").agg(F.min(F.struct(-F.col("n"), "value")).alias("most"))
    values = truths.join(spelled, [*ITEM, "form"]).select(*ITEM, F.col("form").alias("normalized"), F.col("most.value").alias("value"), "n_chains")
    final = [(*key, weight) for key, weight in weights.items()]
    return values, spark.createDataFrame(final, "attr string, chain_id string, weight long")
