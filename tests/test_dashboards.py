"""Stored summaries, inflation, price competition, clustered files and kept-up vote counts against plain versions."""

import datetime
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricefold.operators import catalog, sketches
from pricefold.operators.trends import chain_inflation
from pricefold.plans.dashboard import TABLE, update_dashboard
from pricefold.plans.export import write_for_filters
from pricefold.schemas import ITEMS_SCHEMA, PRICES_SCHEMA, STORES_SCHEMA
from pricefold.sources.tables import ParquetTables

START = datetime.datetime(2025, 11, 3)


def price_rows(n, seed=0, chains="ab", stores=4, items=30, days=60):
    """Made-up prices, some without a store, item price or time."""
    rng = random.Random(seed)
    maybe = lambda value, p=0.03: None if rng.random() < p else value
    return [
        (maybe(rng.choice(chains)), "1", maybe(str(rng.randrange(stores))), "9", maybe(rng.choice([0.0, 1.5, 2.0, 2.5, 4.0, 8.0])), 1.0,
         f"i{rng.randrange(items)}", maybe(START + datetime.timedelta(hours=rng.randrange(24 * days))))
        for _ in range(n)
    ]


def test_drilldown_from_summaries_of_single_days(spark, tmp_path):
    rows = price_rows(6000, items=400)
    categories = spark.createDataFrame([(f"i{n}", "ABC"[n % 3]) for n in range(350)], "item_code string, category string")
    prices = spark.createDataFrame(rows, PRICES_SCHEMA)
    path, later = str(tmp_path / "summaries"), f"price_update_date >= '{START + datetime.timedelta(30)}'"
    for part in (f"NOT ({later})", later):  # summaries of later days join those of earlier ones
        sketches.daily_price_summaries(prices.where(part), categories).write.mode("append").parquet(path)
    want = defaultdict(list)
    for chain, _, _, _, price, _, item, time in rows:
        if None not in (chain, price, time) and int(item[1:]) < 350:
            week = time.date() - datetime.timedelta(time.weekday())
            for mask in range(8):
                key = [v if mask >> i & 1 else None for i, v in enumerate((week, chain, "abc"[int(item[1:]) % 3]))]
                want[tuple(key)].append((item, price))
    got = {tuple(r)[:3]: r for r in sketches.drilldown(spark.read.parquet(path)).collect()}
    assert set(got) == set(want)
    for key, own in want.items():
        row, items, paid = got[key], {i for i, _ in own}, [p for _, p in own]
        assert row.n_rows == len(own) and abs(row.approx_items - len(items)) <= 0.03 * len(items) and row.approx_median in paid
        assert max(sum(p < row.approx_median for p in paid), sum(p > row.approx_median for p in paid)) <= 0.52 * len(own) + 1
    assert sketches.drilldown(sketches.daily_price_summaries(prices.limit(0), categories)).count() == 0


def plain_inflation(rows, days):
    series, logs = defaultdict(dict), defaultdict(list)
    for chain, _, store, _, price, _, item, time in rows:
        if None not in (chain, store, price, time):
            own = series[chain, store, item]
            own[time] = min(own.get(time, price), price)
    dates = [t.date() for own in series.values() for t in own]
    for (chain, _, _), own in series.items():
        for n in range((max(dates) - min(dates)).days + 1):
            day = min(dates) + datetime.timedelta(n)
            now, then = ([own[t] for t in sorted(own) if t.date() <= d] for d in (day, day - datetime.timedelta(days)))
            if now and then and now[-1] > 0 and then[-1] > 0:
                logs[chain, day].append(math.log(now[-1] / then[-1]))
    return {key: (len(own), 100 * math.exp(sum(own) / len(own))) for key, own in logs.items()}


def test_inflation_equals_a_day_by_day_count(spark):
    rows = price_rows(500, seed=1)
    prices = spark.createDataFrame(rows, PRICES_SCHEMA)
    got = {(r.chain_id, r.day): (r.n_series, r["index"]) for r in chain_inflation(prices).collect()}
    want = plain_inflation(rows, 28)
    assert set(got) == set(want) and all(got[k] == pytest.approx(want[k]) for k in want)
    assert chain_inflation(prices.limit(0)).count() == 0


def test_stores_and_items_lie_in_few_files(spark, tmp_path):
    hot = [("a", "1", "0", "9", 1.0, 1.0, f"i{n % 40}", START) for n in range(2000)] + [("b", "1", str(n % 50), "9", 1.0, 1.0, "hot", None) for n in range(1500)]
    for name, rows in {"all": hot + price_rows(2500, seed=2, stores=60, items=500), "few": price_rows(5), "none": []}.items():
        prices = spark.createDataFrame(rows, PRICES_SCHEMA)
        write_for_filters(prices, str(tmp_path / name))
        files = list((tmp_path / name).glob("file_no=*/*.parquet"))
        back = spark.read.schema(prices.schema.add("file_no", "integer")).parquet(str(tmp_path / name)).collect() if files else []
        assert Counter(tuple(r)[:-1] for r in back) == Counter(rows) and len(files) <= 64
        assert all(n <= len(rows) / 32 + 1 for n in Counter(r.file_no for r in back).values())
        for key in (lambda r: (r.chain_id, r.store_id), lambda r: r.item_code):
            own, places = Counter(map(key, back)), defaultdict(set)
            for r in back:
                places[key(r)].add(r.file_no)
            assert all(len(places[k]) <= 16 + 64 * n / len(rows) for k, n in own.items())


def test_renamed_rows_are_found_without_comparing_the_lookups_again(spark):
    def lookups(products, chain):
        return {
            "products": spark.createDataFrame(products, "item_code string, item_name string"),
            "places": spark.createDataFrame([("c", "1", "s")], "chain_id string, store_id string, store_name string"),
            "chains": spark.createDataFrame([("c", "C"), ("d", chain)], "chain_id string, chain_name string"),
        }

    # Made-up names: one stays and comes twice, one stays missing, one goes missing, one is new.
    before = lookups([("same", "n"), ("none", None), ("lost", "n")], "D")
    after = lookups([("same", "n"), ("same", "n"), ("none", None), ("lost", None), ("new", "n")], "E")
    keys = [("c", "1", i) for i in ("same", "same", "none", "lost", "new", None)] + [("d", None, "same"), (None, "1", "same")]
    wide = spark.createDataFrame(keys, "chain_id string, store_id string, item_code string")
    wide = wide.select("*", *[F.lit(None).cast("string").alias(c) for c in catalog.DASHBOARD_COLUMNS if c not in wide.columns])
    found = catalog.with_renamed(wide, before, after)
    want = [(*k, k[2] in ("lost", "new") or k[0] == "d") for k in keys]
    assert Counter(map(tuple, found.select("chain_id", "store_id", "item_code", "renamed").collect())) == Counter(want)
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_published_changes_lead_to_the_new_table(spark, tmp_path):
    old = price_rows(400, seed=7, items=12) + price_rows(20, seed=7, items=12)
    new = price_rows(50, seed=8, items=14)
    items = [[(f"i{n}", f"name {n}" if n % 3 else "None", "maker", "IL", "d") for n in range(12)]]
    items.append([(i, "better" if i in ("i1", "i3") else name, *rest) for i, name, *rest in items[0]] + [("i13", "late", "maker", None, "d")])
    stores = [[("a", "Chain A", str(n), f"store {n}", "street", "town", "0") for n in range(3)]]
    stores.append([*stores[0][:2], ("a", "Chain A", "2", "a store", "street", "city", "0"), ("b", "Chain B", "1", "", "street", "town", "0")])
    categories = spark.createDataFrame([("i1", "c"), ("i2", "d")], "item_code string, category string")
    before, after = (
        catalog.dashboard_lookups(spark.createDataFrame(i, ITEMS_SCHEMA), spark.createDataFrame(s, STORES_SCHEMA), categories)
        for i, s in zip(items, stores, strict=True)
    )
    wide = [catalog.dashboard_prices(spark.createDataFrame(rows, PRICES_SCHEMA), names) for rows, names in ((old, before), (old + new, after))]
    published = ParquetTables(spark, str(tmp_path), {TABLE: wide[0].schema})
    published.append(TABLE, wide[0], "start")
    counts = [Counter(map(tuple, table.collect())) for table in wide]
    want = {row: counts[1][row] - counts[0][row] for row in counts[0] | counts[1] if counts[1][row] != counts[0][row]}
    for _ in range(2):  # the second time, as after a stop, changes nothing
        changes = update_dashboard(published, spark.createDataFrame(new, PRICES_SCHEMA), before, after, "delivery")
        assert {tuple(r)[:-1]: r.copies for r in changes.collect()} == want
        assert Counter(map(tuple, published.read(TABLE).collect())) == counts[1]
