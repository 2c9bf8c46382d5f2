"""The command line over a landing tree, including a resumed run."""

from builders import price_line
from pricefold.__main__ import run
from test_sources import write_tree


def test_refresh_over_a_landing_tree(spark, tmp_path):
    landing = tmp_path / "landing"
    # Made-up delivery: two price files and a store file.
    write_tree(landing, {
        ("2016-09-08_05_41_18", "A_2016-09-08_05_41_18.csv"): [price_line("1", name="milk"), price_line("2", name="tea"), ""],
        ("2016-09-08_05_41_18", "B_2016-09-08_05_41_18.csv"): [price_line("1", name="milk", when="2016-08-12 00:00:00")],
        ("2016-09-08_05_41_18", "stores_2016-09-08_05_41_18.csv"): ["1|c|23|s|a|x|z"],
    })
    warehouse = str(tmp_path / "warehouse")
    args = ["refresh", "--landing", str(landing), "--warehouse", warehouse, "--run-id", "r1"]
    report = run(spark, args)
    assert report["rows_added"] == {"product_dim": 2, "price_facts": 3, "store_dim": 1}
    again = run(spark, args)
    assert again["rows_added"] == report["rows_added"]
    from pricefold.plans.importer import TABLE_SCHEMAS
    from pricefold.sources.tables import ParquetTables

    tables = ParquetTables(spark, warehouse, TABLE_SCHEMAS)
    assert tables.read("price_facts").count() == 3
    assert report["history_loaded"] and not again["history_loaded"]
    assert spark.read.parquet(f"{warehouse}/feed_history").count() == 3
    names = {r.item_code: r.item_name for r in tables.read("product_dim").collect()}
    assert names == {"1": "milk", "2": "tea"}


def test_import_from_line_tables_then_compact(spark, tmp_path):
    from builders import lines
    from pricefold.plans.importer import TABLE_SCHEMAS
    from pricefold.sources.tables import ParquetTables

    price_path, store_path = str(tmp_path / "price_lines"), str(tmp_path / "store_lines")
    lines(spark, [("s1", "A.csv", price_line("1")), ("s1", "A.csv", price_line("2"))]).write.parquet(price_path)
    lines(spark, [("s1", "stores_1.csv", "1|c|23|s|a|x|z")]).write.parquet(store_path)
    warehouse = str(tmp_path / "warehouse")
    base = ["--warehouse", warehouse, "--price-lines", price_path, "--store-lines", store_path]
    assert run(spark, ["import", "--run-id", "a", *base])["rows_added"]["price_facts"] == 2
    tables = ParquetTables(spark, warehouse, TABLE_SCHEMAS)
    before = sorted(map(tuple, tables.read("price_facts").collect()), key=repr)
    report = run(spark, ["compact", "--run-id", "c", "--warehouse", warehouse])
    assert report["rows_kept"] == {"product_dim": 2, "price_facts": 2, "store_dim": 1}
    assert all(len(tables.live_folders(name)) == 1 for name in TABLE_SCHEMAS)
    assert sorted(map(tuple, tables.read("price_facts").collect()), key=repr) == before
