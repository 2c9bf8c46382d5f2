"""Writes that overlap, stop half-way or come from several streams lose and repeat nothing."""

import pytest
from pyspark.sql import types as T

from pricefold.functions import fields
from pricefold.plans import streaming_jobs
from pricefold.sources.tables import ParquetTables

ONE_COLUMN = T.StructType([T.StructField("x", T.LongType())])


def test_rows_appended_while_a_replace_runs_stay(spark, tmp_path):
    first, other = (ParquetTables(spark, str(tmp_path), {"t": ONE_COLUMN}) for _ in range(2))
    first.append("t", spark.range(1).toDF("x"), "a")
    before = first.read("t")
    other.append("t", spark.range(10, 11).toDF("x"), "b")
    first.replace("t", before.selectExpr("x + 100 AS x"), "c")
    assert sorted(r.x for r in first.read("t").collect()) == [10, 100]
    other.compact("t", "d")
    assert sorted(r.x for r in first.read("t").collect()) == [10, 100]


def test_only_own_versions_before_the_last_replaced_are_deleted(spark, tmp_path):
    ParquetTables(spark, str(tmp_path), {"t": ONE_COLUMN}).append("t", spark.range(1).toDF("x"), "other")
    tables = ParquetTables(spark, str(tmp_path), {"t": ONE_COLUMN}, keep_replaced=1)
    for i in range(4):
        before = tables.read("t")
        tables.replace("t", before.selectExpr("x + 1 AS x"), f"run{i}")
    assert [r.x for r in before.collect()] == [3] and [r.x for r in tables.read("t").collect()] == [4]
    assert sorted(tag for _, _, tag, _ in tables._versions("t")) == ["other", "run2", "run3"]
    tables.append("t", spark.range(1).toDF("x"), "more")
    assert tables.read("t").count() == 2


def test_streams_read_tables_of_one_file_and_of_many(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/price_lines.parquet").repartition(4).write.parquet(str(tmp_path / "price_lines.parquet"))
    one, many = (streaming_jobs.stream_listing_counts_by_window(spark, d) for d in (small_dir, str(tmp_path)))
    assert one.count() > 0 and sorted(one.collect()) == sorted(many.collect())


def test_a_final_line_break_is_not_part_of_a_number_or_time(spark):
    row = spark.range(1).selectExpr("'1.5\\r' AS n", "'2025-01-01 00:00:00\\n' AS t")
    assert row.select(fields.is_decimal(row.n), fields.timestamp_or_null(row.t)).first()[:] == (False, None)
