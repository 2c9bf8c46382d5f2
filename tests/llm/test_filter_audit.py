import random
import re
from itertools import permutations

from pricefold.llm.filter_audit import COPIES, TEXT_FILTERS, failure_counts, filter_interactions, neighbour_swaps

NAMES = [*TEXT_FILTERS, COPIES]


def test_swaps_lead_through_all_orders():
    for n in range(6):
        order, seen = list(range(n)), {tuple(range(n))}
        for place in neighbour_swaps(n):
            order[place : place + 2] = order[place + 1], order[place]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert seen == set(permutations(range(n)))


def plain_failures(rows):
    """For each row, the filters that it fails."""
    failed = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)
        failed.append({
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": earlier,
        })
    return failed


def test_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(5)
    kinds = ["", None, "short", "x y " * 60, " ".join(map(str, range(120))), "Z | " * 90, "\t\n " + " ".join(f"Word{i}" for i in range(101)), "é" * 40_000 + "&"]
    rows = [(i, rng.choice(kinds), rng.choice(["de", "en", None, ""])) for i in range(150)]
    rows += [rows[7], rows[7], (None, "short", "de"), (None, "short", "de")]  # repeated rows and rows without an id
    marks = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)] + [(4, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, failed string")
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = filter_interactions(failure_counts(docs, labels, TEXT_FILTERS), NAMES).collect()

    good, toxic = ({m[0] for m in marks if m[0] is not None and m[k] == 1} for k in (1, 2))
    failures, want = plain_failures(rows), set()
    for part in {r[2] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, failures, strict=True) if (r[2] or "") == part]
        found = {}
        for order in permutations(NAMES):
            left = own
            for step, name in enumerate(order, 1):
                lost, left = [r for r in left if r[1][name]], [r for r in left if not r[1][name]]
                found["".join(order), step] = name, len(left), lost
        for (order, step), (name, kept, lost) in found.items():
            fails = sum(f[name] for _, f in own)
            only = sum(f[name] and sum(f.values()) == 1 for _, f in own)
            total = sum(len(entry[2]) for entry in found.values() if entry[0] == name)
            marked = (sum(i in known for i, _ in lost) for known in (good, toxic))
            want.add((part, order, step, kept, len(lost), fails - len(lost), only, *marked, total))
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert filter_interactions(failure_counts(docs.limit(0), labels, TEXT_FILTERS), NAMES).count() == 0
