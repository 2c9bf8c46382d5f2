"""Command line for the scheduled jobs.

    python -m pricefold refresh --landing /data/landing --warehouse /data/warehouse --run-id 2025-11-16_06

``--landing`` is a landing tree (``<root>/<snapshot>/output/<file>``); use
``--price-lines`` and ``--store-lines`` instead for Parquet tables of lines.
``compact`` folds the appends of many runs into one version of each table.
The warehouse holds the target tables (``product_dim``, ``price_facts``,
``store_dim``) and the snapshot-partitioned ``feed_history``. ``--run-id``
tags every write of the run, so running the same command again after a
failure resumes it instead of appending twice. With ``--database-url`` the target
tables are ``items``, ``prices`` and ``store`` in that database; the warehouse then
holds the history and the copies by which a run resumes.
"""

import argparse
import json
import sys

from pyspark.sql import SparkSession

from pricefold.plans import history, importer, roundtrip
from pricefold.sources.history import HistoryTable
from pricefold.sources.lines import read_landing_tree, read_lines_table, spread
from pricefold.sources.tables import ParquetTables

COMMANDS = ("import", "load-history", "reload-history", "enhance", "refresh", "compact")


def _lines(spark: SparkSession, args) -> tuple:
    if args.landing:
        tree = read_landing_tree(spark, args.landing)
        return spread(tree, args.parse_tasks), tree
    if not (args.price_lines and args.store_lines):
        raise SystemExit("give --landing, or both --price-lines and --store-lines")
    return (spread(read_lines_table(spark, args.price_lines), args.parse_tasks), read_lines_table(spark, args.store_lines))


def run(spark: SparkSession, argv: list[str]) -> dict:
    parser = argparse.ArgumentParser(prog="python -m pricefold", description="Price-feed jobs on Spark.")
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument("--warehouse", required=True, help="folder of the target tables and the history")
    parser.add_argument("--run-id", required=True, help="tag of this run; reuse it to resume a failed run")
    parser.add_argument("--landing", help="landing tree <root>/<snapshot>/output/<file>")
    parser.add_argument("--price-lines", help="Parquet table of price-file lines")
    parser.add_argument("--store-lines", help="Parquet table of store-file lines")
    parser.add_argument("--parse-tasks", type=int, help="deal price lines out to so many tasks, for deliveries of one large file")
    parser.add_argument("--database-url", help="JDBC address of the database with the target tables")
    args = parser.parse_args(argv)

    if args.database_url and args.command == "compact":
        raise SystemExit("compact is for Parquet tables")
    if args.database_url:
        tables = roundtrip.database_tables(spark, args.database_url, f"{args.warehouse.rstrip('/')}/runs")
    else:
        tables = ParquetTables(spark, args.warehouse, importer.TABLE_SCHEMAS)
    hist = HistoryTable(spark, f"{args.warehouse.rstrip('/')}/feed_history")
    report: dict = {"command": args.command, "run_id": args.run_id}
    if args.command in ("import", "refresh"):
        prices, stores = _lines(spark, args)
        report["rows_added"] = importer.run_import(prices, stores, tables, args.run_id).rows_added
    if args.command in ("load-history", "refresh"):
        report["history_loaded"] = history.load_history(_lines(spark, args)[0], hist, tag=args.run_id)
    if args.command == "reload-history":
        history.reload_history(_lines(spark, args)[0], hist)
        report["history_reloaded"] = True
    if args.command in ("enhance", "refresh"):
        report["products_written"] = history.enhance_items(tables, hist, f"{args.run_id}-enhance")
    if args.command == "compact":
        report["rows_kept"] = {
            name: tables.compact(name, f"{args.run_id}-compact").rows for name in importer.TABLE_SCHEMAS
        }
    return report


def main() -> None:
    spark = SparkSession.builder.appName("pricefold").getOrCreate()
    try:
        print(json.dumps(run(spark, sys.argv[1:])))
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
