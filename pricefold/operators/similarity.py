"""Exact set-similarity join on character 3-grams.

Candidate pairs come from prefix filtering (Vernica, Carey and Li, SIGMOD
2010): with tokens ordered globally from rarest to most common, two sets with
Jaccard index at least t share a token among the first |s| - ceil(t |s|) + 1
tokens of each. Prefixes therefore hold rare tokens, which keeps the
candidate join small, and no pair at or above the threshold is missed.
Candidates are then verified with the exact Jaccard index.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefold.functions.text import trigram_set
from pricefold.workspace import stored


def similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``text_a < text_b`` of distinct texts (column ``text``, with their 3-gram
    set ``tokens``) whose Jaccard index is at least ``threshold``."""
    token_rows = texts.select("text", F.explode("tokens").alias("token"))
    freq = token_rows.groupBy("token").agg(F.count("*").alias("df"))
    eps = 1e-9
    n = F.size("ordered")
    prefix_len = n - F.ceil(F.lit(threshold - eps) * n) + 1
    ordered = (
        token_rows.join(freq, "token")
        .groupBy("text")
        .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("ordered"))
    )
    prefixes = ordered.select("text", n.alias("n"), F.explode(F.slice("ordered", 1, prefix_len.cast("int"))).alias("p"))
    a = prefixes.select(F.col("text").alias("text_a"), F.col("n").alias("na"), F.col("p.token").alias("token"))
    b = prefixes.select(F.col("text").alias("text_b"), F.col("n").alias("nb"), F.col("p.token").alias("token"))
    # Sets whose sizes differ too much can't reach the threshold.
    near_size = F.least("na", "nb") >= F.lit(threshold - eps) * F.greatest("na", "nb")
    candidates = a.join(b, "token").where((F.col("text_a") < F.col("text_b")) & near_size).select("text_a", "text_b").distinct()
    sa = texts.select(F.col("text").alias("text_a"), F.col("tokens").alias("ta"))
    sb = texts.select(F.col("text").alias("text_b"), F.col("tokens").alias("tb"))
    inter = F.size(F.array_intersect("ta", "tb"))
    jaccard = inter / (F.size("ta") + F.size("tb") - inter)
    return (
        candidates.join(sa, "text_a")
        .join(sb, "text_b")
        .select("text_a", "text_b", jaccard.alias("similarity"))
        .where(F.col("similarity") >= threshold - eps)
    )


def similar_pairs(docs: DataFrame, key: str, text: str, threshold: float) -> DataFrame:
    """Pairs ``key_a < key_b`` whose texts' 3-gram sets have Jaccard >= threshold.

    Distinct texts are compared once, however many keys share them; keys come back
    at the end. Texts are stored first, as several steps read them.
    """
    keyed = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).distinct(), "keyed-texts")
    texts = keyed.select("text").distinct().withColumn("tokens", trigram_set(F.col("text"))).where(F.size("tokens") > 0)
    texts = stored(texts, "texts")
    same = texts.select(F.col("text").alias("text_a"), F.col("text").alias("text_b"), F.lit(1.0).alias("similarity"))
    a, b = (keyed.select(F.col("key").alias(f"key_{side}"), F.col("text").alias(f"text_{side}")) for side in "ab")
    other_text = F.col("text_a") != F.col("text_b")
    return (
        similar_texts(texts, threshold).unionByName(same)
        .join(a, "text_a").join(b, "text_b")
        .where((other_text & (F.col("key_a") != F.col("key_b"))) | (F.col("key_a") < F.col("key_b")))
        .select(F.least("key_a", "key_b").alias("key_a"), F.greatest("key_a", "key_b").alias("key_b"), "similarity")
    )
