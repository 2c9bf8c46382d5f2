import random
import re

from rows import documents, prose

from pricefold.llm.ngram_join import ngram_components


def plain_components(rows, width, percent):
    """(id, set size, smallest id reached) by comparing all pairs."""

    def ngrams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = [ngrams(text) for _, text in rows]
    known = [(i, s) for (i, _), s in zip(rows, sets, strict=True) if s and i is not None]
    links = [(i, j) for n, (i, a) in enumerate(known) for j, b in known[:n] if 100 * len(a & b) >= percent * len(a | b)]
    component = {i: i for i, _ in rows}
    while any(component[i] != component[j] for i, j in links):
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
    return sorted(((i, len(s), component[i]) for (i, _), s in zip(rows, sets, strict=True)), key=str)


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_components_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    texts = ["", None, "one", "One", "two words", "TWO\twords", "a b c", "a b c a b c a b c", "é x y z", "é x  Y z", "!! ?", " \n"]
    for family in range(12):  # families whose members reach each other through others at most
        base = prose(family, rng.choice([12, 60, 200]))
        texts += [edited(base, rng, rng.choice([0, 1, 1, 2, 3, 4, 6])) for _ in range(25)]
    words = prose(77, 300)
    for step in range(8):  # a chain of edits
        words[30 * step : 30 * step + 8] = prose(200 + step, 8)
        texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4]), (5, texts[6])]  # repeated rows and ids, no id
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, component_id string")
    for width, percent in ((3, 90), (2, 70)):
        got = sorted((tuple(r) for r in ngram_components(docs, width, percent).collect()), key=str)
        assert got == plain_components(rows, width, percent)
    assert ngram_components(docs.limit(0)).count() == 0


def test_a_large_family_and_a_long_text(spark):
    rng, base = random.Random(1), prose(4, 150)
    texts = [edited(base, rng, 1) for _ in range(3000)] + [" ".join(prose(5, 60_000))] * 2
    got = {(r.doc_id, r.component_id) for r in ngram_components(documents(spark, texts)).collect()}
    assert got == {(i, 0) for i in range(3000)} | {(3000, 3000), (3001, 3000)}
