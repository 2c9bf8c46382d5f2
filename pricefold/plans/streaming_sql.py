"""Final results of the streaming jobs stated in plain SQL (DuckDB dialect);
test oracles. A stream's final result does not depend on batch boundaries."""

from pricefold.plans.feed_sql import VALID_PRICE_ROWS_SQL
from pricefold.plans.pipeline_sql import HISTORY_AFTER_LOAD_SQL

_PRICE_COLUMNS = "chain_id, sub_chain_id, store_id, item_id, item_price, qty, item_code, price_update_date"

STREAMED_PRICES_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_PRICE_ROWS_SQL}) WHERE item_code IS NOT NULL),
c AS (SELECT * FROM v WHERE NOT EXISTS (SELECT 1 FROM price_facts p WHERE p.chain_id = v.chain_id
        AND p.store_id = v.store_id AND p.item_code = v.item_code AND p.price_update_date = v.price_update_date))
SELECT {_PRICE_COLUMNS} FROM price_facts
UNION ALL SELECT {_PRICE_COLUMNS} FROM c
WHERE chain_id IS NULL OR store_id IS NULL OR price_update_date IS NULL
   OR snapshot = (SELECT min(snapshot) FROM c d WHERE d.chain_id = c.chain_id AND d.store_id = c.store_id
                  AND d.item_code = c.item_code AND d.price_update_date = c.price_update_date)
"""

STREAMED_HISTORY_SQL = HISTORY_AFTER_LOAD_SQL

NEW_ITEM_ALERTS_SQL = f"""
SELECT item_code, arg_min(snapshot, (snapshot, line_id)) AS first_snapshot,
       arg_min(line_id, (snapshot, line_id)) AS first_line_id, arg_min(chain_id, (snapshot, line_id)) AS chain_id
FROM ({VALID_PRICE_ROWS_SQL}) v
WHERE item_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.item_code = v.item_code)
GROUP BY item_code
"""

PRICE_DROP_ALERTS_SQL = f"""
SELECT line_id, chain_id, store_id, item_code, price_update_date, prev_price, item_price,
       item_price / prev_price AS drop_ratio
FROM (SELECT *, lag(item_price) OVER (PARTITION BY chain_id, store_id, item_code
                                      ORDER BY price_update_date, line_id) AS prev_price
      FROM ({VALID_PRICE_ROWS_SQL})
      WHERE item_code IS NOT NULL AND item_price IS NOT NULL AND price_update_date IS NOT NULL)
WHERE prev_price > 0 AND item_price / prev_price < 0.85
"""

LISTING_COUNTS_SQL = f"""
SELECT chain_id, date_trunc('hour', price_update_date) AS window_start,
       date_trunc('hour', price_update_date) + INTERVAL 1 HOUR AS window_end, count(*) AS n
FROM ({VALID_PRICE_ROWS_SQL}) WHERE chain_id IS NOT NULL AND price_update_date IS NOT NULL GROUP BY ALL
"""

LATEST_PRICE_UPSERT_SQL = f"""
SELECT chain_id, store_id, item_code,
       max(price_update_date) AS price_update_date,
       arg_max_null(item_price, (price_update_date, snapshot, line_id)) AS item_price,
       arg_max(snapshot, (price_update_date, snapshot, line_id)) AS snapshot,
       arg_max(line_id, (price_update_date, snapshot, line_id)) AS line_id
FROM ({VALID_PRICE_ROWS_SQL})
WHERE chain_id IS NOT NULL AND store_id IS NOT NULL AND item_code IS NOT NULL AND price_update_date IS NOT NULL
GROUP BY ALL
"""
