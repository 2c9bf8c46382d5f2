from rows import documents, prose

from pricefold.llm import near_duplicates
from pricefold.llm.decontamination import benchmark_hits, passages_of, words_of
from pricefold.llm.near_duplicates import near_duplicate_classes


def test_near_copies_form_classes(spark):
    base = prose(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    far = [*base[:120], *prose(2, 180)]
    texts = [" ".join(base), " ".join(near).upper(), " ".join(far), "", None, "", "!!", "!!", "two words", "Two, words", " ".join(prose(3, 200))]
    docs = documents(spark, texts, class_id="clash").unionByName(documents(spark, texts[:1], class_id="repeated"))
    docs = docs.unionByName(spark.createDataFrame([(None, texts[0], "no id")], docs.schema))
    got = sorted((tuple(r) for r in near_duplicate_classes(docs).collect()), key=str)
    want = [(0, 0), (0, 0), (1, 0), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 6), (8, 8), (9, 8), (10, 10), (None, None)]
    assert got == sorted(want, key=str)
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_a_large_family_of_different_copies_is_one_class(spark):
    base = prose(4, 120)
    family = [" ".join([*base[: i % 119], f"edit{i}", *base[i % 119 + 1 :]]) for i in range(5000)]
    assert near_duplicate_classes(documents(spark, family)).select("class_id").distinct().count() == 1


def edited(base, copy, edits):
    """``base`` with words of its own in ``edits`` places that no other copy changes."""
    words = list(base)
    for k in range(edits):
        words[5 + 80 * k + 6 * copy] = f"edit{copy}x{k}"
    return " ".join(words)


def test_copies_that_resemble_only_their_original_join_it(spark):
    base = prose(9, 600)
    family = [*(edited(base, copy, 7) for copy in range(11)), " ".join(base)]
    assert near_duplicate_classes(documents(spark, family)).select("class_id").distinct().count() == 1


def test_blocks_of_a_large_bucket_meet_each_other(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)
    base = prose(9, 600)
    family = [*(edited(base, copy, 7) for copy in range(11)), " ".join(base)]
    assert near_duplicate_classes(documents(spark, family)).select("class_id").distinct().count() == 1


def test_a_chain_of_edits_is_one_class(spark):
    words, chain = prose(10, 600), []
    for step in range(12):
        words[5 + 48 * step : 25 + 48 * step] = prose(100 + step, 20)
        chain.append(" ".join(words))
    assert near_duplicate_classes(documents(spark, chain)).select("class_id").distinct().count() == 1


def test_passages_match_a_plain_search(spark):
    items = [("b", " ".join(prose(5, 40))), ("a", "Short item"), ("c", ""), (None, "never"), ("d", None), ("e", " ".join(prose(5, 40)[5:20]))]
    leak = prose(5, 40)
    texts = [" ".join([*prose(6, 30), *leak[3:17], *prose(7, 9)]), "a SHORT-item, short item", " ".join(leak * 2), "short", "", None, " ".join(prose(8, 5000))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    docs = documents(spark, texts, hits="clash")
    found = sorted(benchmark_hits(docs, bench).collect())
    assert found == sorted(benchmark_hits(docs, bench, search_chars=100).collect())  # several searches, one result
    for row, text in zip(found, texts, strict=True):
        words, hit, names = words_of(text), set(), set()
        for name, item in items:
            for passage in passages_of(words_of(item)) if name else ():
                for i in range(len(words) - len(passage) + 1):
                    if tuple(words[i : i + len(passage)]) == passage:
                        hit |= set(range(i, i + len(passage)))
                        names.add(name)
        assert row.n_words == len(words) and row["items"] == sorted(names)
        assert {i for h in row.hits for i in range(h.start, h.end)} == hit
    assert benchmark_hits(docs, bench.limit(0)).where("size(hits) > 0").count() == 0
