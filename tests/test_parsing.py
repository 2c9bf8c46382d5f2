"""Strict and lenient parsing of feed lines, and routing of files by name."""

import datetime

from builders import lines
from pricefold.operators import feeds

SNAP = "2016-09-08_05_41_18"
FILE = "Chain_2016-09-08_05_41_18.csv"

# Made-up lines; the item_code field names the case.
CASES = [
    "1|1|23|9|11.90|150.00|Acme|IL|d|חלב|ok|2016-08-11 12:10:52",
    "1|1|23|9|abc|1|Acme|IL|d|n|badprice|2016-08-11 12:10:52",
    "1|1|23|9|1.5|1|Acme|IL|d|n|badts|yesterday",
    "1|1|23|9|1.5|1|Acme|IL|d|n|short",
    "1|1|23|9|1.5|1|Acme|IL|d|n|long|2016-08-11 12:10:52|x",
    "1|1|23|9|1.5|1|Acme|IL|d|n||2016-08-11 12:10:52",
    "1|1|23|9|1.5|1||IL|d|n|nullts|",
    '1|1|23|9|1.5|1|Acme|IL|d|"a|b"|quoted|2016-08-11 12:10:52',
    '1|1|23|9|1.5|1|Ac"me|IL|d|n|midquote|2016-08-11 12:10:52',
    "",
]


def case_lines(spark):
    return lines(spark, [(SNAP, FILE, l) for l in CASES])


def test_strict_parse_keeps_whole_valid_lines(spark):
    rows = feeds.strict_price_rows(case_lines(spark))
    assert sorted(r.item_code or "" for r in rows.collect()) == ["", "midquote", "nullts", "ok", "quoted"]
    # The verdict does not depend on the projection.
    assert rows.select("item_code").count() == 5
    assert rows.count() == 5
    by_code = {r.item_code: r for r in rows.collect()}
    assert by_code["ok"].item_name == "חלב" and by_code["ok"].item_price == 11.9 and by_code["ok"].qty == 150.0
    assert by_code["ok"].price_update_date == datetime.datetime(2016, 8, 11, 12, 10, 52)
    assert by_code["quoted"].item_name == "a|b"
    assert by_code["midquote"].manufacture_name == 'Ac"me'
    assert by_code["nullts"].price_update_date is None and by_code["nullts"].manufacture_name is None


def test_malformed_lines_have_reasons(spark):
    got = {r.line_id: r.reason for r in feeds.malformed_price_lines(case_lines(spark)).collect()}
    assert got == {2: "bad_number", 3: "bad_timestamp", 4: "field_count", 5: "field_count"}


def test_lenient_parse_keeps_every_nonblank_line(spark):
    rows = {r.line_id: r for r in feeds.lenient_history_rows(case_lines(spark)).collect()}
    assert len(rows) == 9
    assert rows[2].item_price is None and rows[2].item_code == "badprice"
    assert rows[3].price_update_date is None
    assert rows[4].item_code == "short" and rows[4].price_update_date is None
    assert rows[5].item_code == "long"
    assert rows[6].item_code == ""
    assert rows[8].item_code == 'b"'


def test_quoting_rules(spark):
    made_up = [
        '1|1|23|9|1|1|"say ""hi"""|IL|d|n|q1|',
        '1|1|23|9|1|1|"unterminated|IL|d|n|q2|',
        '1|1|23|9|1|1|"x"y|IL|d|n|q3|',
        "1|1|23|9|-1.5e2|+2|m|IL|d|n|num|",
        "1|1|23|9|12,90|1|m|IL|d|n|comma|",
        "1|1|23|9|1|1|m|IL|d|n|baddate|2025-02-30 10:00:00",
    ]
    df = lines(spark, [(SNAP, FILE, l) for l in made_up])
    valid = {r.item_code: r for r in feeds.strict_price_rows(df).collect()}
    assert valid["q1"].manufacture_name == 'say "hi"'
    assert valid["num"].item_price == -150.0 and valid["num"].qty == 2.0
    bad = {r.line_id: r.reason for r in feeds.malformed_price_lines(df).collect()}
    assert bad == {2: "field_count", 3: "field_count", 5: "bad_number", 6: "bad_timestamp"}


def test_routing_by_file_name(spark):
    df = lines(
        spark,
        [
            ("s1", "A.csv", "x"),
            ("s1", "B.txt", "x"),
            ("s1", "Stores.csv", "x"),
            ("s1", "stores_x.csv", "x"),
            ("s1", "megastore.csv", "x"),
        ],
    )
    price = {r.file_name for r in feeds.price_file_lines(df).collect()}
    store = {r.file_name for r in feeds.store_file_lines(df).collect()}
    assert price == {"A.csv", "B.txt", "Stores.csv"}
    assert store == {"stores_x.csv"}


def test_file_quality_law(spark):
    report = feeds.file_quality_report(case_lines(spark)).collect()[0]
    assert report.n_lines == 10 and report.n_blank == 1
    assert report.n_valid == 5 and report.n_malformed == 4
    assert report.n_lines == report.n_blank + report.n_valid + report.n_malformed
    assert report.n_null_code == 1 and report.n_null_time == 1
