"""Import rules: items once, prices per occurrence, stores by first snapshot,
reruns, resumes, and equality with a file-by-file import."""

import datetime

import pytest

from builders import lines, price_line
from pricefold.operators import deltas, feeds
from pricefold.plans.importer import TABLE_SCHEMAS, StopRequested, import_items_and_prices, import_stores, run_import
from pricefold.sources.tables import ParquetTables


def tables(spark, tmp_path, name="t"):
    return ParquetTables(spark, str(tmp_path / name), TABLE_SCHEMAS)


def seed(spark, t, items=(), prices=(), stores=()):
    for name, rows in (("product_dim", items), ("price_facts", prices), ("store_dim", stores)):
        t.replace(name, spark.createDataFrame(list(rows), TABLE_SCHEMAS[name]), "seed")


T0 = datetime.datetime(2016, 8, 11, 12, 10, 52)


def test_new_code_in_two_files_is_added_once(spark, tmp_path):
    t = tables(spark, tmp_path)
    seed(spark, t)
    df = lines(spark, [("s1", "A.csv", price_line("777")), ("s1", "B.csv", price_line("777", when="2016-08-12 00:00:00"))])
    report = import_items_and_prices(df, t, "r1")
    items = t.read("product_dim").collect()
    assert [tuple(r) for r in items] == [("777", "None", "None", "None", "None")]
    assert report.rows_added == {"product_dim": 1, "price_facts": 2}


def test_price_rules_occurrences_changes_and_nulls(spark, tmp_path):
    t = tables(spark, tmp_path)
    seed(spark, t, prices=[("1", "1", "23", "9", 1.5, 1.0, "k", T0)])
    df = lines(
        spark,
        [
            ("s1", "A.csv", price_line("new", when="2016-08-13 00:00:00")),
            ("s1", "B.csv", price_line("new", when="2016-08-13 00:00:00")),
            ("s1", "A.csv", price_line("k", price="9.99")),  # known key, changed price
            ("s1", "A.csv", price_line("k", when="2016-01-01 00:00:00")),  # known price, older new time
            ("s1", "A.csv", price_line("nt", when="")),  # NULL update time
        ],
    )
    assert import_items_and_prices(df, t, "r1").rows_added["price_facts"] == 4
    # A rerun adds only the row whose key has a NULL part.
    assert import_items_and_prices(df, t, "r2").rows_added["price_facts"] == 1
    # An empty delta writes nothing.
    assert t.read("product_dim").count() == 3
    assert import_items_and_prices(df, t, "r3").rows_added["product_dim"] == 0


def test_store_first_snapshot_wins_with_its_repeats(spark, tmp_path):
    t = tables(spark, tmp_path)
    seed(spark, t, stores=[("1", "c", "5", "old", "a", "x", "z")])
    df = lines(
        spark,
        [
            ("s1", "stores_1.csv", "1|c|7|new|a|x|z"),
            ("s1", "stores_1.csv", "1|c|7|new|a|x|z"),
            ("s2", "stores_2.csv", "1|c|7|renamed|a|x|z"),
            ("s2", "stores_2.csv", "1|c|5|changed|a|x|z"),
            ("s2", "stores_2.csv", "|c|8|nokey|a|x|z"),
        ],
    )
    assert import_stores(df, t, "r1").rows_added["store_dim"] == 2
    names = sorted(r.store_name for r in t.read("store_dim").collect())
    assert names == ["new", "new", "old"]


def test_resume_after_stop_equals_one_run(spark, tmp_path):
    df = lines(spark, [("s1", "A.csv", price_line(c, when=w)) for c in ("a", "b") for w in ("2016-08-12 00:00:00", "")])
    once = tables(spark, tmp_path, "once")
    seed(spark, once)
    import_items_and_prices(df, once, "r")
    for stop_after in ("product_dim", "price_facts"):
        resumed = tables(spark, tmp_path, f"resumed-{stop_after}")
        seed(spark, resumed)

        def stop(step, target=stop_after):
            if step == target:
                raise StopRequested(step)

        with pytest.raises(StopRequested):
            import_items_and_prices(df, resumed, "r", after_step=stop)
        import_items_and_prices(df, resumed, "r")
        for name in ("product_dim", "price_facts"):
            assert sorted(map(tuple, resumed.read(name).collect()), key=repr) == sorted(
                map(tuple, once.read(name).collect()), key=repr
            )


def file_by_file(spark, df, items, prices, stores_):
    """A model of importing one file after another: items are re-read each
    file, prices are judged against the baseline frozen at the start, and the
    store table is re-read each snapshot."""
    rows = feeds.strict_price_rows(df).collect()
    baseline = {(p.chain_id, p.store_id, p.item_code, p.price_update_date) for p in prices}
    item_codes = {i.item_code for i in items}
    added_items, added_prices = [], []
    for file in sorted({(r.snapshot, r.file_name) for r in rows}):
        in_file = [r for r in rows if (r.snapshot, r.file_name) == file and r.item_code is not None]
        for code in sorted({r.item_code for r in in_file} - item_codes):
            added_items.append(code)
            item_codes.add(code)
        for r in in_file:
            key = (r.chain_id, r.store_id, r.item_code, r.price_update_date)
            if None in key or key not in baseline:
                added_prices.append(r)
    return sorted(added_items), len(added_prices)


def test_set_based_import_equals_file_by_file(spark, tmp_path):
    made_up = [
        ("s1", "A.csv", price_line("1", when="2016-08-01 00:00:00")),
        ("s1", "A.csv", price_line("1", when="2016-08-01 00:00:00")),
        ("s1", "B.csv", price_line("2", when="")),
        ("s2", "A.csv", price_line("1", when="2016-08-01 00:00:00", price="3")),
        ("s2", "A.csv", price_line("3", when="2016-08-02 00:00:00", store="")),
        ("s2", "B.csv", "broken|line"),
        ("s2", "B.csv", price_line("", when="2016-08-02 00:00:00")),
    ]
    df = lines(spark, made_up)
    t = tables(spark, tmp_path)
    existing_items = [("2", "x", "y", "z", "w")]
    existing_prices = [("1", "1", "23", "9", 1.0, 1.0, "1", datetime.datetime(2016, 8, 1))]
    seed(spark, t, items=existing_items, prices=existing_prices)
    report = import_items_and_prices(df, t, "r")
    want_items, want_prices = file_by_file(
        spark, df, t.read("product_dim", exclude_tag="r").collect(), t.read("price_facts", exclude_tag="r").collect(), []
    )
    got_items = sorted(r.item_code for r in t.read("product_dim").collect() if r.item_name == "None")
    assert got_items == want_items
    assert report.rows_added["price_facts"] == want_prices


def test_run_import_reports_observed_counts(spark, tmp_path):
    t = tables(spark, tmp_path)
    seed(spark, t)
    prices_df = lines(spark, [("s1", "A.csv", price_line("9"))])
    stores_df = lines(spark, [("s1", "stores_1.csv", "1|c|7|new|a|x|z")])
    report = run_import(prices_df, stores_df, t, "r")
    assert report.rows_added == {"product_dim": 1, "price_facts": 1, "store_dim": 1}
    assert sorted(map(tuple, report.as_dataframe(spark).collect())) == [("items", 1), ("prices", 1), ("store", 1)]


def test_dedupe_keeps_one_candidate_per_key(spark):
    df = lines(spark, [("s1", "A.csv", price_line("1", price=p)) for p in ("1", "2", "2")])
    rows = feeds.strict_price_rows(df)
    out = deltas.dedupe_new_prices(deltas.new_prices(rows, spark.createDataFrame([], TABLE_SCHEMAS["price_facts"])))
    got = out.collect()
    assert len(got) == 1 and got[0].n_seen == 3 and got[0].item_price == 1.0


def test_opt_in_imports_append_what_they_return(spark, tmp_path):
    df = lines(spark, [("s1", "A.csv", price_line("k", when=w)) for w in ("", "", "2016-08-13 00:00:00", "2016-08-13 00:00:00")])
    for null_safe, once, want_first, want_second in ((True, False, 4, 0), (False, True, 2, 1)):
        t = tables(spark, tmp_path, f"opt-{null_safe}-{once}")
        seed(spark, t)
        first = import_items_and_prices(df, t, "r1", null_safe=null_safe, once_per_key=once)
        second = import_items_and_prices(df, t, "r2", null_safe=null_safe, once_per_key=once)
        assert (first.rows_added["price_facts"], second.rows_added["price_facts"]) == (want_first, want_second)
