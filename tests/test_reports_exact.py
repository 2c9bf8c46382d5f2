"""Reports without a SQL statement, checked on the real tables against
brute-force computations in Python."""

import bisect
import collections

import pytest
from pricefold.plans import reports
from test_summaries import union_find


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def valid_rows(spark, data_dir):
    from pricefold.plans import feed_jobs

    return feed_jobs.valid_price_rows(spark, data_dir).collect()


def test_item_code_link_groups(spark, data_dir):
    rows = [r for r in valid_rows(spark, data_dir) if r.chain_id is not None and r.item_id is not None
            and r.item_code is not None]
    edges = [("m|" + r.item_code, f"c|{r.chain_id}|{r.item_id}") for r in rows]
    comp = union_find(edges)
    members = collections.defaultdict(set)
    for r in rows:
        members[comp["m|" + r.item_code]].add(r.item_code)
    want = {c: (min(members[comp["m|" + c]]), len(members[comp["m|" + c]])) for c in {r.item_code for r in rows}}
    got = {r.item_code: (r.group_code, r.group_size) for r in reports.item_code_link_groups(spark, data_dir).collect()}
    assert got == want


def test_sketch_reports_within_bounds(spark, data_dir):
    rows = [r for r in valid_rows(spark, data_dir) if r.item_code is not None]
    counts = collections.Counter(r.item_code for r in rows)
    n = len(rows)
    heavy = {r.item_code: r.est_share for r in reports.approx_heavy_item_codes(spark, data_dir).collect()}
    for code, c in counts.items():
        if c / n >= 0.01:
            assert code in heavy
    for code, est in heavy.items():
        assert counts[code] / n >= 0.009 and abs(est - counts[code] / n) <= 0.001
    per_chain = collections.defaultdict(set)
    for r in rows:
        if r.chain_id is not None:
            per_chain[r.chain_id].add(r.item_code)
    for r in reports.approx_distinct_items_per_chain(spark, data_dir).collect():
        assert abs(r.approx_items - len(per_chain[r.chain_id])) <= 0.02 * len(per_chain[r.chain_id])


def test_quartiles_rank_bound(spark, data_dir):
    prices = spark.read.parquet(f"{data_dir}/price_facts.parquet").collect()
    cats = collections.defaultdict(list)
    for r in spark.read.parquet(f"{data_dir}/item_categories.parquet").collect():
        if r.category is not None:
            cats[r.item_code].append(r.category.strip(" ").lower())
    by_cat = collections.defaultdict(list)
    for r in prices:
        if r.item_price is not None and cats.get(r.item_code):
            by_cat[min(cats[r.item_code])].append(r.item_price)
    for r in reports.approx_price_quantiles_by_category(spark, data_dir).collect():
        values = sorted(by_cat[r.category])
        n = len(values)
        assert r.n_rows == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, "a returned quartile must be one of the prices"
            assert min(abs(rank - q * n) for rank in range(lo, hi + 1)) <= 0.01 * n + 1
