"""Landing trees, target tables and plan shapes."""

import os

from pyspark.sql import functions as F

from builders import lines, price_line
from pricefold.operators import deltas, feeds, voting
from pricefold.plans.importer import TABLE_SCHEMAS
from pricefold.schemas import ITEMS_SCHEMA, PRICES_SCHEMA
from pricefold.sources.lines import PRICE_HEADER, STORE_HEADER, by_snapshot, read_landing_tree
from pricefold.sources.tables import ParquetTables


def write_tree(root, files):
    """files: {(snapshot, name): [lines]}; each file gets its header first."""
    for (snapshot, name), body in files.items():
        folder = root / snapshot / "output"
        folder.mkdir(parents=True, exist_ok=True)
        header = STORE_HEADER if name.startswith("store") else PRICE_HEADER
        (folder / name).write_text("\n".join([header] + body) + "\n", encoding="utf-8")


def test_landing_tree_round_trip(spark, tmp_path):
    # Made-up delivery with Hebrew text, a quoted pipe, a blank line and CRLF endings.
    files = {
        ("2016-09-08_05_41_18", "Chain_2016-09-08_05_41_18.csv"): [
            price_line("1", name="חלב 3%"),
            price_line("2", name='"a|b"'),
            "",
            price_line("3") + "\r",
        ],
        ("2016-09-08_05_41_18", "stores_2016-09-08_05_41_18.csv"): ["1|c|2|n|a|city|z"],
        ("2016-09-09_05_41_18", "Other_2016-09-09_05_41_18.txt"): [price_line("4")],
    }
    write_tree(tmp_path, files)
    got = read_landing_tree(spark, str(tmp_path))
    rows = sorted((r.snapshot, r.file_name, r.line) for r in got.collect())
    want = sorted((s, n, l.rstrip("\r")) for (s, n), body in files.items() for l in body)
    assert rows == want
    # Lines keep their order within a file.
    chain = [r.line for r in got.where(F.col("file_name").startswith("Chain")).orderBy("line_id").collect()]
    assert chain == [l.rstrip("\r") for l in files[("2016-09-08_05_41_18", "Chain_2016-09-08_05_41_18.csv")]]
    valid = feeds.strict_price_rows(got)
    assert sorted(r.item_code for r in valid.collect()) == ["1", "2", "3", "4"]


def test_tables_commit_whole_writes_and_skip_done_tags(spark, tmp_path):
    t = ParquetTables(spark, str(tmp_path / "t"), {"items": ITEMS_SCHEMA})
    assert t.read("items").count() == 0
    rows = spark.createDataFrame([("1", "a", "b", "c", "d")], ITEMS_SCHEMA)
    assert t.append("items", rows, "run1").rows == 1
    again = t.append("items", rows, "run1")
    assert again.skipped_as_done and t.read("items").count() == 1
    assert not t.append("items", rows.limit(0), "run2").committed
    assert t.read("items", exclude_tag="run1").count() == 0
    # A replace that reads the table itself leaves the old version intact until done.
    t.replace("items", t.read("items").withColumn("item_name", F.lit("z")), "v2")
    assert [r.item_name for r in t.read("items").collect()] == ["z"]
    leftovers = [n for n in os.listdir(tmp_path / "t" / "items") if n.startswith("_staging")]
    assert leftovers == []


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_anti_joins_and_no_python_in_parse(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/price_lines.parquet")
    prices = spark.createDataFrame([], PRICES_SCHEMA)
    rows = feeds.strict_price_rows(lines)
    plan = plan_text(deltas.new_prices(rows, prices))
    assert "LeftAnti" in plan
    assert "Python" not in plan_text(rows) and "ArrowEval" not in plan_text(rows)
    assert plan_text(rows).count("regexp_extract_all") == 1


def test_enhance_scans_history_once(spark, small_dir):
    history = spark.read.parquet(f"{small_dir}/feed_history.parquet")
    items = spark.read.parquet(f"{small_dir}/product_dim.parquet")
    plan = plan_text(voting.enhance_items(items, history))
    assert plan.count("feed_history.parquet") == 1
    assert TABLE_SCHEMAS["product_dim"] == ITEMS_SCHEMA


def test_compact_keeps_rows_and_collapses_folders(spark, tmp_path):
    t = ParquetTables(spark, str(tmp_path / "c"), {"items": ITEMS_SCHEMA})
    for i in range(3):
        t.append("items", spark.createDataFrame([(str(i), "a", "b", "c", "d")], ITEMS_SCHEMA), f"run{i}")
    assert len(t.live_folders("items")) == 3
    t.compact("items", "compact1")
    assert len(t.live_folders("items")) == 1
    assert sorted(r.item_code for r in t.read("items").collect()) == ["0", "1", "2"]


def test_lines_by_snapshot_read_their_own_folder_only(spark, tmp_path):
    # Made-up lines: a repeat, an empty line, and snapshots whose names are empty or hold signs that paths escape.
    given = lines(spark, [("b/1=%", "A.csv", "x"), ("", "A.csv", ""), ("b/1=%", "A.csv", "x"), ("007", "B.csv", "y|z")])
    parts = by_snapshot(given, str(tmp_path / "copy"))
    assert list(parts) == ["", "007", "b/1=%"]
    for name, part in parts.items():
        assert sorted(part.collect()) == sorted(given.where(F.col("snapshot") == name).collect())
        assert part.schema == given.schema
        assert "PartitionFilters: [isnotnull(folder" in part._jdf.queryExecution().executedPlan().toString()
