"""Streaming jobs give the same final tables whatever the batch boundaries,
and a restart neither repeats nor skips a landed file."""

import datetime

from builders import price_line
from helpers import normalized
from pricefold.plans.importer import TABLE_SCHEMAS
from pricefold.plans.streaming_jobs import STREAM_TABLES
from pricefold.schemas import LINES_SCHEMA
from pricefold.sources.tables import ParquetTables
from pricefold.streaming import jobs


def made_up_lines():
    """Three snapshots; a late row in the last one, repeats and NULL times."""
    rows = []
    for snap, entries in (
        ("2025-11-16_06_00_00", [("1", "10.00", "2025-11-15 10:00:00"), ("2", "5.00", "2025-11-15 11:00:00"),
                                 ("2", "5.00", "2025-11-15 11:00:00"), ("3", "1.00", "")]),
        ("2025-11-16_08_00_00", [("1", "8.00", "2025-11-16 07:00:00"), ("2", "5.00", "2025-11-15 11:00:00"),
                                 ("4", "2.00", "2025-11-16 07:30:00")]),
        ("2025-11-16_10_00_00", [("1", "7.00", "2025-11-15 12:00:00"), ("1", "6.00", "2025-11-16 09:00:00"),
                                 ("3", "1.00", "")]),
    ):
        for code, price, when in entries:
            rows.append((snap, f"Chain_{snap}.csv", price_line(code, price=price, when=when)))
    # A series without a store id, whose price drops in a later snapshot.
    rows.append(("2025-11-16_06_00_00", "Chain_x.csv", price_line("5", price="10.00", when="2025-11-15 10:00:00", store="")))
    rows.append(("2025-11-16_10_00_00", "Chain_y.csv", price_line("5", price="5.00", when="2025-11-16 10:00:00", store="")))
    return [(i + 1, s, f, l) for i, (s, f, l) in enumerate(rows)]


def land(spark, folder, rows, files):
    """Write the lines as ``files`` Parquet files, in snapshot order."""
    per_file = max(1, -(-len(rows) // files))
    for n, start in enumerate(range(0, len(rows), per_file)):
        spark.createDataFrame(rows[start:start + per_file], LINES_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/part{n:03d}"
        )


def run(spark, tmp_path, name, files, job):
    folder = tmp_path / f"landing-{name}"
    land(spark, str(folder), made_up_lines(), files)
    stream = jobs.line_stream(spark, f"{folder}/*", files_per_batch=1)
    return job(stream, str(tmp_path / f"out-{name}"))


def empty_targets(spark, root):
    t = ParquetTables(spark, root, TABLE_SCHEMAS)
    for name, schema in TABLE_SCHEMAS.items():
        t.replace(name, spark.createDataFrame([], schema), "seed")
    return t


def import_job(spark):
    def job(stream, out):
        t = empty_targets(spark, out)
        jobs.run_to_end(jobs.import_prices_stream(stream, t, f"{out}/_checkpoint"))
        return t.read("price_facts").collect()

    return job


def test_import_stream_independent_of_batches(spark, tmp_path):
    one = run(spark, tmp_path, "one", 1, import_job(spark))
    many = run(spark, tmp_path, "many", 5, import_job(spark))
    assert normalized(one) == normalized(many)
    # Code 2's repeated key is new in the first snapshot only, with both repeats;
    # code 3's NULL time makes its row new in every snapshot.
    codes = sorted(r.item_code for r in one)
    assert codes.count("2") == 2 and codes.count("3") == 2 and codes.count("1") == 4


def alert_jobs(spark, kind):
    def job(stream, out):
        state = ParquetTables(spark, out, STREAM_TABLES)
        if kind == "drops":
            jobs.run_to_end(jobs.price_drop_alerts_stream(stream, state, f"{out}/_checkpoint"))
            return state.read("drop_alerts").collect()
        if kind == "latest":
            jobs.run_to_end(jobs.latest_price_stream(stream, state, f"{out}/_checkpoint"))
            return state.read("latest_prices").collect()
        if kind == "windows":
            jobs.run_to_end(jobs.listing_counts_stream(stream, state, f"{out}/_checkpoint"))
            return state.read("listing_counts").collect()
        items = spark.createDataFrame([("4", "x", "x", "x", "x")], TABLE_SCHEMAS["product_dim"])
        jobs.run_to_end(jobs.new_item_alerts_stream(stream, items, state, f"{out}/_checkpoint"))
        return state.read("alerts").collect()

    return job


def test_alert_streams_independent_of_batches(spark, tmp_path):
    for kind in ("drops", "latest", "windows", "items"):
        one = run(spark, tmp_path, f"{kind}-one", 1, alert_jobs(spark, kind))
        many = run(spark, tmp_path, f"{kind}-many", 4, alert_jobs(spark, kind))
        assert normalized(one) == normalized(many), kind


def test_late_row_is_placed_by_update_time(spark, tmp_path):
    drops = run(spark, tmp_path, "late", 3, alert_jobs(spark, "drops"))
    # Code 1 in time order: 10.00 (11-15 10h), 7.00 late (11-15 12h), 8.00, 6.00.
    got = sorted((r.prev_price, r.item_price) for r in drops if r.item_code == "1")
    assert got == [(8.0, 6.0), (10.0, 7.0)]
    assert [(r.store_id, r.prev_price, r.item_price) for r in drops if r.item_code == "5"] == [(None, 10.0, 5.0)]
    latest = {r.item_code: r for r in run(spark, tmp_path, "late-latest", 3, alert_jobs(spark, "latest"))}
    assert latest["1"].item_price == 6.0 and latest["1"].price_update_date == datetime.datetime(2025, 11, 16, 9)


def test_restart_neither_repeats_nor_skips(spark, tmp_path):
    rows = made_up_lines()
    folder = tmp_path / "landing-restart"
    out = str(tmp_path / "out-restart")
    t = empty_targets(spark, out)
    land(spark, str(folder), rows[:4], 1)
    stream = jobs.line_stream(spark, f"{folder}/*", files_per_batch=1)
    jobs.run_to_end(jobs.import_prices_stream(stream, t, f"{out}/_checkpoint"))
    spark.createDataFrame(rows[4:], LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/part999")
    stream = jobs.line_stream(spark, f"{folder}/*", files_per_batch=1)
    jobs.run_to_end(jobs.import_prices_stream(stream, t, f"{out}/_checkpoint"))
    whole = run(spark, tmp_path, "whole", 1, import_job(spark))
    assert normalized(t.read("price_facts").collect()) == normalized(whole)


def test_drop_alerts_match_row_by_row_order(spark):
    import random

    rng = random.Random(9)
    rows = []
    for line_id in range(1, 400):
        store = rng.choice(["1", "2", None])
        when = datetime.datetime(2025, 11, 15) + datetime.timedelta(hours=rng.randint(0, 6))
        price = rng.choice([10.0, 10.0, 10.0, 8.0, 5.0, 0.0])
        rows.append((line_id, "c", store, rng.choice(["a", "b"]), when, price))
    df = spark.createDataFrame(rows, "line_id long, chain_id string, store_id string, item_code string, "
                                     "price_update_date timestamp_ntz, item_price double")
    got = sorted((r.line_id, r.prev_price) for r in jobs.drop_alerts(df, 0.85).collect())
    want = []
    series = {}
    for r in sorted(rows, key=lambda r: (r[4], r[0])):
        key = (r[1], r[2], r[3])
        prev = series.get(key)
        if prev is not None and prev > 0 and r[5] / prev < 0.85:
            want.append((r[0], prev))
        series[key] = r[5]
    assert got == sorted(want)
