"""Fitted trends, price periods, chain reliability and line repair against plain versions."""

import datetime
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pricefold.operators import feeds, trends
from pricefold.operators.reliability import reliable_values
from pricefold.operators.repair import repaired_price_lines
from pricefold.operators.trends import category_price_trend, cheapest_division, price_level_periods

BASE = datetime.date(2025, 11, 1)


def price_table(spark, points):
    rows = [(item, price, None if day is None else datetime.datetime.combine(day, datetime.time(8))) for item, day, price in points]
    return spark.createDataFrame(rows, "item_code string, item_price double, price_update_date timestamp_ntz")


def test_trend_survives_a_changing_assortment(spark, monkeypatch):
    monkeypatch.setattr(trends, "ITEMS_PER_PART", 10)
    rng = random.Random(2)
    days = [BASE + datetime.timedelta(n) for n in range(-5, 12)]
    points = []
    for item in range(60):  # half of the items come late or leave early; all follow one trend
        level = rng.uniform(1, 500)
        sold = days if item % 2 else sorted(rng.sample(days, 6))
        points += [(f"i{item}", day, level * 1.01 ** (day - BASE).days) for day in sold]
    categories = spark.createDataFrame([(f"i{n}", " Dairy") for n in range(60)] + [("x", "other"), ("y", "late")], "item_code string, category string")
    odd = [("x", BASE, 3.0), ("x", BASE, None), ("x", None, 9.0), ("x", days[-1], -1.0), ("y", days[-1], 2.0), ("i0", datetime.date(2024, 1, 1), 0.0)]
    got = {(r.category, r.day): r for r in category_price_trend(price_table(spark, points + odd), categories, BASE).collect()}
    assert {day for category, day in got if category == "dairy"} == set(days)
    for (category, day), row in got.items():
        assert row["index"] == pytest.approx(100 * 1.01 ** (day - BASE).days if category == "dairy" else 100)
    assert got["other", BASE].n_items == 1 and not any(c == "late" for c, _ in got)


def test_trend_equals_least_squares(spark):
    rng = random.Random(3)
    days = [BASE + datetime.timedelta(n) for n in range(8)]
    points = [(f"i{i}", day, rng.uniform(1, 9)) for i in range(15) for day in rng.sample(days, rng.randint(1, 5))]
    points += [("far", day, 5.0) for day in (datetime.date(2024, 1, 1), datetime.date(2024, 1, 2))]  # days that nothing links
    items, dates = sorted({p[0] for p in points}), sorted({p[1] for p in points})
    design = np.zeros((len(points), len(items) + len(dates)))
    for row, (item, day, _) in enumerate(points):
        design[row, items.index(item)] = design[row, len(items) + dates.index(day)] = 1
    effects = np.linalg.lstsq(design, np.log([p[2] for p in points]), rcond=None)[0][len(items) :]
    categories = spark.createDataFrame([(i, "c") for i in items], "item_code string, category string")
    got = {r.day: r["index"] for r in category_price_trend(price_table(spark, points), categories, BASE).collect()}
    want = {d: 100 * math.exp(e - effects[dates.index(BASE)]) for d, e in zip(dates, effects, strict=True) if d in days}
    assert got == pytest.approx(want)
    assert category_price_trend(price_table(spark, points).limit(0), categories, BASE).count() == 0


def division_cost(y, begins, penalty):
    parts = [y[a:b] for a, b in zip(begins, [*begins[1:], len(y)], strict=True)]
    return sum(((part - part.mean()) ** 2).sum() + penalty for part in parts)


def test_division_is_the_cheapest_of_all():
    rng = np.random.default_rng(4)
    for n in [1, 2, 3, *range(4, 11)] * 3:
        y = np.repeat(rng.normal(0, 1, n), rng.integers(1, 4, n))[:n] + rng.normal(0, 0.1, n)
        for penalty in (1e-4, 0.05, 1.0):
            every = ([0, *cut] for k in range(n) for cut in itertools.combinations(range(1, n), k))
            assert division_cost(y, cheapest_division(y, penalty), penalty) == pytest.approx(min(division_cost(y, b, penalty) for b in every))


def test_periods_of_steady_prices(spark):
    days = [BASE + datetime.timedelta(2 * n) for n in range(20)]
    points = [("step", day, (10.0 if n < 12 else 14.0) * (1 + 0.001 * (n % 2))) for n, day in enumerate(days)] + [("flat", day, 3.0) for day in days]
    got = sorted(map(tuple, price_level_periods(price_table(spark, points)).collect()))
    assert [r[:4] for r in got] == [("flat", days[0], days[-1], 20), ("step", days[0], days[11], 12), ("step", days[12], days[-1], 8)]
    assert [r[4] for r in got] == pytest.approx([3, 10.005, 14.007], rel=1e-4)


def test_broken_lines_are_repaired_where_one_reading_fits(spark):
    whole = ["7", "1", "004", "55", "12.90", "1", "Maker", "IL", "desc", "Milk", "729", "2025-11-16 08:00:00"]

    def line(change=None, **fields):
        pieces = list(whole)
        for at, value in fields.items():
            pieces[int(at[1:])] = value
        return "|".join(change(pieces) if change else pieces)

    cases = {  # made-up broken lines
        line(_4="12,9"): ("repaired", 12.9), line(_4="₪12.90"): ("repaired", 12.9), line(_4="1,290"): ("lost", None), line(_4="N/A"): ("lost", None),
        line(_9="Milk|3%"): ("repaired", 12.9), line(_6='"Mak|er', _9="Milk|3|%"): ("repaired", 12.9), line(lambda p: [*p, "more"]): ("repaired", 12.9),
        line(lambda p: p[:11]): ("repaired", 12.9), line(lambda p: p[:10]): ("lost", None), line(_11="16/11/2025 08:00", _5="1,5"): ("repaired", 12.9),
        line(_11="2025-11-16T08:00:00", _5="x"): ("lost", None), line(_11="31/02/2025 08:00", _4="1,5"): ("lost", None), "": ("lost", None),
        line(lambda p: [*p[:10], "11", "", "22", ""]): ("ambiguous", None),
    }
    rejected = spark.createDataFrame(list(enumerate(cases)), "line_id long, line string")
    for row, (text, want) in zip(sorted(repaired_price_lines(rejected).collect()), cases.items(), strict=True):
        assert (row.status, row.item_price) == want, text
        if row.status == "repaired":
            assert (row.chain_id, row.store_id, row.item_code) == ("7", "004", "729")
            assert row.price_update_date in (None, datetime.datetime(2025, 11, 16, 8))


def test_repair_leaves_valid_lines_to_the_strict_parse(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/price_lines.parquet")
    rejected = feeds.malformed_price_lines(lines)
    repaired = repaired_price_lines(rejected)
    assert repaired.count() == rejected.count() and repaired.join(feeds.strict_price_rows(lines), "line_id").count() == 0
