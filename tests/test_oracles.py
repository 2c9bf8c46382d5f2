"""Every deterministic job against an independent SQL statement of its result."""

import pytest

from helpers import duckdb_over, normalized
from pricefold.plans import (
    export,
    feed_jobs,
    feed_sql,
)

ORDERED = [
    (export.sorted_price_export_job, export.SORTED_PRICES_SQL, ["chain_id", "store_id", "item_code", "price_update_date"]),
    (export.sorted_store_export_job, export.SORTED_STORES_SQL, ["chain_id", "store_id"]),
    (export.sorted_item_codes_job, export.SORTED_ITEM_CODES_SQL, ["item_code"]),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,key", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_export_order(spark, request, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    got = job(spark, data_dir).collect()
    want = duckdb_over(data_dir).sql(sql).fetchall()
    assert normalized(got) == normalized(want)

    def sort_key(row):
        return tuple((v is not None, v) for v in (row[k] for k in key))

    assert [sort_key(r) for r in got] == sorted(sort_key(r) for r in got)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rebuilt_prices_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = duckdb_over(data_dir).sql(feed_sql.REBUILT_PRICES_SQL)
    rebuilt = feed_jobs.rebuild_prices_table(spark, data_dir)
    assert normalized(rebuilt.select(expected.columns).collect()) == normalized(expected.fetchall())
