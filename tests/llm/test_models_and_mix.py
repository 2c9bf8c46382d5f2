import numpy as np
import pytest
from rows import documents, prose

import corpus_pipeline
from pricefold.llm.languages import PIECE_BYTES, ByteNetwork, _words_of, learn_languages, tell_languages
from pricefold.llm.mixing import cycled_weights, mix_sources, source_targets
from pricefold.llm.quality import learn_quality, score_quality


def test_targets_stop_at_the_cap():
    targets = source_targets({"a": 100, "b": 1000, None: 400}, {"a": 5, "b": 2, None: 1}, 1.5, 2.0)
    assert targets["a"] == 200 and sum(targets.values()) == pytest.approx(2250)
    assert targets["b"] == pytest.approx(2 * targets[None])
    assert cycled_weights([None, "b", "a", "B"], (5, 2, 1)) == {"B": 5, "a": 2, "b": 1, None: 5}
    assert source_targets({}, {}, 1.5, 2.0) == {}


def test_mix_meets_its_targets_whatever_the_partitions(spark):
    texts = [" ".join(["w"] * (1 + i * 7919 % 400)) for i in range(6000)] + ["", None, "\u00a0x y"]
    docs = documents(spark, texts, copies="clash").selectExpr("*", "CASE WHEN doc_id % 3 > 0 THEN 'big' WHEN doc_id % 2 = 0 THEN 'small' END AS source")
    mixed = [mix_sources(d, lambda s: cycled_weights(s, (5, 2, 1))).toPandas() for d in (docs, docs.repartition(7))]
    first, second = (m.sort_values("doc_id", ignore_index=True) for m in mixed)
    assert first.equals(second) and len(first) == len(texts) and first["size"].iloc[-1] == 2
    for _, own in first.groupby("source", dropna=False):
        assert abs((own["size"] * own["copies"]).sum() - own["target"].iloc[0]) <= own["size"].max()
    assert first["copies"].between(0, 2).all()
    assert mix_sources(docs.limit(0), lambda s: {}).count() == 0


def test_small_sources_meet_their_targets_beside_large_ones(spark):
    small = [" ".join(["w"] * (2000 + i * 7919 % 3000)) for i in range(25)]
    docs = documents(spark, small).selectExpr("*", "'small' AS source")
    large = spark.range(100, 3100).selectExpr("id AS doc_id", "repeat('w ', CAST(1 + id % 50 AS int)) AS text", "'large' AS source")
    weights = lambda sources: {"small": 1, "large": 1}
    alone, beside = (mix_sources(d, weights, share=0.5).where("source = 'small'").toPandas() for d in (docs, docs.unionByName(large)))
    for mixed in (alone, beside):
        assert abs((mixed["size"] * mixed["copies"]).sum() / mixed["target"].iloc[0] - 1) < 0.002


def test_network_slopes_match_differences():
    network = ByteNetwork(["a", "b"])
    network.weights = [w.astype(float) for w in network.weights]
    codes, truth = np.random.default_rng(0).integers(97, 100, (4, 5)), np.array([0, 1, 1, 0, 1])
    loss = lambda: -np.log(network.label(codes)[:, np.arange(5), truth]).mean()
    for weight, slope in zip(network.weights, network.slopes(codes, truth), strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = weight[at]
        weight[at] = before + 1e-3
        up = loss()
        weight[at] = before - 1e-3
        assert (up - loss()) / 2e-3 == pytest.approx(slope[at], rel=1e-2)
        weight[at] = before


def test_all_pieces_of_long_words_are_learned():
    run = "漢字かな" * 30
    assert b"".join(_words_of(f"{run} Ab")) == f"{run}ab".encode() and max(map(len, _words_of(run))) == PIECE_BYTES


def test_languages_of_unseen_texts(spark):
    other = lambda seed: " ".join(prose(seed, 80)).translate(str.maketrans("aeiou", "öüyäé"))
    texts = [t for i in range(30) for t in (" ".join(prose(i, 80)), other(i))]
    docs = documents(spark, texts).selectExpr("*", "if(doc_id % 2 = 0, 'plain', 'dotted') AS lang")
    network = learn_languages(docs)
    new = documents(spark, [" ".join(prose(99, 50)), other(98), "", None, "12 345 !", "«»", "a" * 200_000], lang_pred="clash")
    told = sorted(tell_languages(new, network).collect())
    assert [r.lang_pred for r in told][:6] == ["plain", "dotted", "und", "und", "und", "und"] and all(0 <= r.score <= 1 for r in told)
    assert {r.lang_pred for r in tell_languages(new, learn_languages(docs.limit(0))).collect()} == {"und"}


def test_quality_of_unseen_texts(spark):
    bad = lambda seed: " | ".join(w.upper() + "!!" for w in prose(seed, 100))
    texts = [t for i in range(60) for t in (" ".join(prose(i, 100)), bad(i))]
    docs = documents(spark, texts)
    labels = docs.selectExpr("doc_id", "CAST(1 - doc_id % 2 AS int) AS quality")
    new = documents(spark, [" ".join(prose(99, 90)), bad(98), "", None, "x" * 300_000], score="clash")
    scores = [r.score for r in sorted(score_quality(new, learn_quality(docs, labels)).collect(), key=lambda r: r.doc_id)]
    assert scores[0] > 0.7 and scores[1] < 0.3 and all(0 <= s <= 1 for s in scores)
    assert {r.score for r in score_quality(new, learn_quality(docs, labels.where("quality = 0"))).collect()} == {0.0}


def test_pipeline_keeps_columns_and_odd_rows(spark, tmp_path):
    good = [" ".join(prose(i, 100)) for i in range(40)]
    texts = [*good, good[0], "", None]
    docs = documents(spark, texts, source="s", score="mine", hits="mine")
    docs = docs.unionByName(docs.where("doc_id = 1").selectExpr("CAST(NULL AS long) AS doc_id", "text", "source", "score", "hits"))
    docs.selectExpr("doc_id", "int(text <> '') AS quality").where("quality = 1").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("i", " ".join(prose(3, 30)))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 3 not in ids and 40 not in ids and {0, 1, 2, None} <= ids
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
