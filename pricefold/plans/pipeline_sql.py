"""The import, history and enhance jobs' results stated in plain SQL (DuckDB
dialect) over the input tables; test oracles for the pipelines."""

from pricefold.plans.feed_sql import LENIENT_HISTORY_ROWS_SQL, NEW_ITEM_CODES_SQL, NEW_PRICES_SQL, NEW_STORES_SQL

_PRICE_COLUMNS = "chain_id, sub_chain_id, store_id, item_id, item_price, qty, item_code, price_update_date"
_STORE_COLUMNS = "chain_id, chain_name, store_id, store_name, store_address, store_city, store_zipcode"
_HISTORY_COLUMNS = (
    "snapshot, chain_id, sub_chain_id, store_id, item_id, item_price, qty, manufacture_name, "
    "manufacture_country, manufacture_item_desc, item_name, item_code, price_update_date"
)

PRICES_AFTER_IMPORT_SQL = f"""
SELECT {_PRICE_COLUMNS} FROM price_facts
UNION ALL SELECT {_PRICE_COLUMNS} FROM ({NEW_PRICES_SQL})
"""

STORES_ADDED_SQL = f"""
SELECT {_STORE_COLUMNS} FROM (
  SELECT *, min(snapshot) OVER (PARTITION BY chain_id, store_id) AS first_snapshot FROM ({NEW_STORES_SQL}))
WHERE snapshot = first_snapshot
"""

STORES_AFTER_IMPORT_SQL = f"""
SELECT {_STORE_COLUMNS} FROM store_dim UNION ALL SELECT * FROM ({STORES_ADDED_SQL})
"""

ROWS_ADDED_SQL = f"""
SELECT 'items' AS table_name, (SELECT count(*) FROM ({NEW_ITEM_CODES_SQL})) AS rows_added
UNION ALL SELECT 'prices', (SELECT count(*) FROM ({NEW_PRICES_SQL}))
UNION ALL SELECT 'store', (SELECT count(*) FROM ({STORES_ADDED_SQL}))
"""

HISTORY_AFTER_LOAD_SQL = f"""
SELECT {_HISTORY_COLUMNS} FROM feed_history
UNION ALL SELECT {_HISTORY_COLUMNS} FROM ({LENIENT_HISTORY_ROWS_SQL})
"""

HISTORY_AFTER_RELOAD_SQL = f"""
SELECT {_HISTORY_COLUMNS} FROM feed_history
WHERE snapshot NOT IN (SELECT snapshot FROM price_lines WHERE NOT contains(file_name, 'store'))
UNION ALL SELECT {_HISTORY_COLUMNS} FROM ({LENIENT_HISTORY_ROWS_SQL})
"""

ITEMS_AFTER_IMPORT_SQL = f"""
SELECT item_code, item_name, manufacture_name, manufacture_country, manufacture_item_desc FROM product_dim
UNION ALL SELECT item_code, 'None', 'None', 'None', 'None' FROM ({NEW_ITEM_CODES_SQL})
"""


def _enhanced(items: str, history: str) -> str:
    votes = " UNION ALL ".join(
        f"SELECT item_code, '{a}' AS attr, {a} AS value FROM ({history}) WHERE item_code IS NOT NULL"
        for a in ("item_name", "manufacture_name", "manufacture_country")
    )
    return f"""
WITH w AS (
  SELECT item_code, attr, value FROM (
    SELECT *, row_number() OVER (PARTITION BY item_code, attr ORDER BY n DESC,
              CASE WHEN value IS NULL THEN 2 WHEN value = '' THEN 1 ELSE 0 END, value) AS pos
    FROM (SELECT item_code, attr, value, count(*) AS n FROM ({votes}) GROUP BY ALL)) WHERE pos = 1)
SELECT p.item_code,
       CASE WHEN a.item_code IS NULL THEN p.item_name ELSE a.value END AS item_name,
       CASE WHEN b.item_code IS NULL THEN p.manufacture_name ELSE b.value END AS manufacture_name,
       CASE WHEN c.item_code IS NULL THEN p.manufacture_country ELSE c.value END AS manufacture_country,
       p.manufacture_item_desc
FROM ({items}) p
LEFT JOIN w a ON a.item_code = p.item_code AND a.attr = 'item_name'
LEFT JOIN w b ON b.item_code = p.item_code AND b.attr = 'manufacture_name'
LEFT JOIN w c ON c.item_code = p.item_code AND c.attr = 'manufacture_country'
"""


ENHANCED_ITEMS_SQL = _enhanced("SELECT * FROM product_dim", "SELECT * FROM feed_history")
FULL_REFRESH_ITEMS_SQL = _enhanced(ITEMS_AFTER_IMPORT_SQL, HISTORY_AFTER_LOAD_SQL)
PRICE_FACTS_SQL = f"SELECT {_PRICE_COLUMNS} FROM price_facts"

DATABASE_AFTER_IMPORT_SQL = f"""
SELECT 'items' AS table_name, * FROM ({_enhanced(ITEMS_AFTER_IMPORT_SQL, "SELECT * FROM feed_history")})
UNION ALL BY NAME SELECT 'prices' AS table_name, * FROM ({PRICES_AFTER_IMPORT_SQL})
UNION ALL BY NAME SELECT 'store' AS table_name, * FROM ({STORES_AFTER_IMPORT_SQL})
"""
