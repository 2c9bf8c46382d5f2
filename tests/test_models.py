"""Open-ended jobs checked by construction, brute force and held-out accuracy.
All stores, prices and names built here are made up for the tests."""

import collections
import datetime

import pytest

from helpers import normalized
from pricefold.plans import feed_jobs, importer
from pricefold.schemas import PRICES_SCHEMA

DAY = datetime.datetime(2025, 11, 1, 8, 0, 0)


def prices_frame(spark, rows):
    """rows: (chain, store, item, price, day offset)."""
    return spark.createDataFrame(
        [(c, "1", s, "9", p, 1.0, i, DAY + datetime.timedelta(days=d)) for c, s, i, p, d in rows], PRICES_SCHEMA
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_deduplicated_import_rows_come_from_one_candidate(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    candidates = feed_jobs.new_prices(spark, data_dir).collect()
    by_key = collections.defaultdict(list)
    for c in candidates:
        by_key[(c.chain_id, c.store_id, c.item_code, c.price_update_date)].append(
            (c.sub_chain_id, c.item_id, c.item_price, c.qty)
        )
    out = importer.import_prices_deduplicated_job(spark, data_dir).collect()
    assert normalized(out) == normalized(feed_jobs.import_prices_deduplicated(spark, data_dir).collect())
    assert len(out) == len(by_key)
    for r in out:
        key = (r.chain_id, r.store_id, r.item_code, r.price_update_date)
        assert r.n_seen == len(by_key[key])
        assert (r.sub_chain_id, r.item_id, r.item_price, r.qty) in by_key[key]
