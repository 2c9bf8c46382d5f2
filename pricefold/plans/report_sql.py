"""The report jobs' results stated in plain SQL (DuckDB dialect) over the
input tables; test oracles for the deterministic reports."""

from pricefold.plans.feed_sql import VALID_PRICE_ROWS_SQL

LATEST_PRICES_SQL = """
WITH r AS (SELECT * FROM price_facts
           WHERE chain_id IS NOT NULL AND store_id IS NOT NULL AND price_update_date IS NOT NULL),
m AS (SELECT chain_id, store_id, item_code, max(price_update_date) AS t FROM r GROUP BY ALL)
SELECT m.chain_id, m.store_id, m.item_code, m.t AS latest_update, count(*) AS n_at_latest,
       min(r.item_price) AS price, count(DISTINCT r.item_price) AS n_prices
FROM m JOIN r ON r.chain_id = m.chain_id AND r.store_id = m.store_id
  AND r.item_code IS NOT DISTINCT FROM m.item_code AND r.price_update_date = m.t
GROUP BY ALL
"""

_CURRENT = f"(SELECT * FROM ({LATEST_PRICES_SQL}) WHERE price IS NOT NULL)"

PRICE_DISPERSION_SQL = f"""
SELECT item_code, count(*) AS n_stores, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price, stddev_pop(price) AS std_price,
       CASE WHEN avg(price) <> 0 THEN stddev_pop(price) / avg(price) END AS cv
FROM {_CURRENT} GROUP BY item_code
"""

CHAIN_PRICE_INDEX_SQL = f"""
WITH c AS {_CURRENT}, ref AS (SELECT item_code, avg(price) AS ref FROM c GROUP BY ALL)
SELECT chain_id, count(*) AS n_obs, 100 * avg(price / ref) AS index
FROM c JOIN ref USING (item_code) WHERE ref > 0 GROUP BY chain_id
"""

ITEM_AVAILABILITY_SQL = """
WITH l AS (SELECT DISTINCT item_code, chain_id, store_id FROM price_facts
           WHERE chain_id IS NOT NULL AND store_id IS NOT NULL)
SELECT item_code, count(*) AS n_stores, count(DISTINCT chain_id) AS n_chains,
       count(*) / (SELECT count(*) FROM (SELECT DISTINCT chain_id, store_id FROM l)) AS store_share
FROM l GROUP BY item_code
"""

BASKET_COST_SQL = f"""
WITH b AS (SELECT item_code FROM ({ITEM_AVAILABILITY_SQL}) ORDER BY n_stores DESC, item_code LIMIT 20)
SELECT chain_id, store_id, count(*) AS n_found, sum(price) AS basket_cost
FROM {_CURRENT} c WHERE item_code IN (SELECT item_code FROM b) GROUP BY ALL
"""

CHEAPEST_CHAIN_SQL = f"""
WITH a AS (SELECT item_code, chain_id, avg(price) AS avg FROM {_CURRENT} GROUP BY ALL)
SELECT item_code, count(*) AS n_chains, arg_min(chain_id, (avg, chain_id)) AS cheapest_chain,
       min(avg) AS cheapest_avg, CASE WHEN min(avg) <> 0 THEN max(avg) / min(avg) END AS spread
FROM a GROUP BY item_code HAVING count(*) >= 2
"""

_POINTS = """(SELECT chain_id, store_id, item_code, price_update_date, min(item_price) AS price
  FROM price_facts WHERE chain_id IS NOT NULL AND store_id IS NOT NULL AND price_update_date IS NOT NULL
    AND item_price IS NOT NULL GROUP BY ALL)"""

PRICE_CHANGE_EVENTS_SQL = f"""
SELECT chain_id, store_id, item_code, price_update_date, old_price, price AS new_price FROM (
  SELECT *, lag(price) OVER (PARTITION BY chain_id, store_id, item_code ORDER BY price_update_date) AS old_price
  FROM {_POINTS}) WHERE old_price IS NOT NULL AND old_price <> price
"""

PRICE_CHANGE_RATE_SQL = f"""
WITH p AS {_POINTS},
s AS (SELECT chain_id, CAST(price_update_date AS DATE) AS day, count(DISTINCT (store_id, item_code)) AS n_series
      FROM p GROUP BY ALL),
e AS (SELECT chain_id, CAST(price_update_date AS DATE) AS day, count(*) AS n_changes
      FROM ({PRICE_CHANGE_EVENTS_SQL}) GROUP BY ALL)
SELECT s.chain_id, s.day, s.n_series, coalesce(e.n_changes, 0) AS n_changes,
       coalesce(e.n_changes, 0) / s.n_series AS change_rate
FROM s LEFT JOIN e ON e.chain_id = s.chain_id AND e.day = s.day
"""

PRICE_SERIES_SQL = """
SELECT item_code, CAST(price_update_date AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT CASE WHEN chain_id IS NOT NULL AND store_id IS NOT NULL THEN (chain_id, store_id) END) AS n_stores,
       min(item_price) AS min_price, max(item_price) AS max_price, avg(item_price) AS avg_price
FROM price_facts WHERE item_price IS NOT NULL AND price_update_date IS NOT NULL GROUP BY ALL
"""

PROMOTION_PERIODS_SQL = f"""
WITH p AS {_POINTS},
reg AS (SELECT chain_id, store_id, item_code, arg_max(price, (k, price)) AS regular_price
        FROM (SELECT chain_id, store_id, item_code, price, count(*) AS k FROM p GROUP BY ALL) GROUP BY ALL),
m AS (SELECT p.*, r.regular_price, p.price < 0.95 * r.regular_price AS promo,
             row_number() OVER (PARTITION BY p.chain_id, p.store_id, p.item_code ORDER BY p.price_update_date)
           - row_number() OVER (PARTITION BY p.chain_id, p.store_id, p.item_code, p.price < 0.95 * r.regular_price
                                ORDER BY p.price_update_date) AS run
      FROM p JOIN reg r ON r.chain_id = p.chain_id AND r.store_id = p.store_id
        AND r.item_code IS NOT DISTINCT FROM p.item_code)
SELECT chain_id, store_id, item_code, min(price_update_date) AS start, max(price_update_date) AS "end",
       count(*) AS n_times, min(price) AS min_price, any_value(regular_price) AS regular_price
FROM m WHERE promo GROUP BY chain_id, store_id, item_code, run
"""

PREVIOUS_KNOWN_PRICE_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_PRICE_ROWS_SQL}) WHERE chain_id IS NOT NULL AND store_id IS NOT NULL
             AND item_code IS NOT NULL AND price_update_date IS NOT NULL),
k AS (SELECT chain_id, store_id, item_code, price_update_date AS t, min(item_price) AS p FROM price_facts
      WHERE chain_id IS NOT NULL AND store_id IS NOT NULL AND price_update_date IS NOT NULL GROUP BY ALL),
j AS (SELECT v.line_id, max(k.t) AS prev_update FROM v LEFT JOIN k ON k.chain_id = v.chain_id
        AND k.store_id = v.store_id AND k.item_code = v.item_code AND k.t < v.price_update_date GROUP BY v.line_id)
SELECT v.line_id, v.chain_id, v.store_id, v.item_code, v.price_update_date, v.item_price, j.prev_update,
       k.p AS prev_price, v.item_price - k.p AS change
FROM v JOIN j USING (line_id) LEFT JOIN k ON k.chain_id = v.chain_id AND k.store_id = v.store_id
  AND k.item_code = v.item_code AND k.t = j.prev_update
"""

DUPLICATE_PRICE_KEYS_SQL = """
SELECT chain_id, store_id, item_code, price_update_date, count(*) AS n, count(DISTINCT item_price) AS n_prices,
       min(item_price) AS min_price, max(item_price) AS max_price
FROM price_facts GROUP BY ALL HAVING count(*) > 1
"""

UNKNOWN_STORE_PRICES_SQL = """
SELECT chain_id, store_id, count(*) AS n_rows, count(DISTINCT item_code) AS n_items,
       max(price_update_date) AS last_update
FROM price_facts p WHERE chain_id IS NOT NULL AND store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_dim s WHERE s.chain_id = p.chain_id AND s.store_id = p.store_id)
GROUP BY ALL
"""

ASSORTMENT_OVERLAP_SQL = """
WITH r AS (SELECT DISTINCT chain_id, item_code FROM price_facts WHERE chain_id IS NOT NULL),
n AS (SELECT chain_id, count(*) AS n FROM r GROUP BY ALL)
SELECT a.chain_id AS chain_a, b.chain_id AS chain_b, a.n AS n_a, b.n AS n_b,
       (SELECT count(*) FROM r x JOIN r y ON x.item_code IS NOT DISTINCT FROM y.item_code
        WHERE x.chain_id = a.chain_id AND y.chain_id = b.chain_id) AS n_common,
       (SELECT count(*) FROM r x JOIN r y ON x.item_code IS NOT DISTINCT FROM y.item_code
        WHERE x.chain_id = a.chain_id AND y.chain_id = b.chain_id) /
       (a.n + b.n - (SELECT count(*) FROM r x JOIN r y ON x.item_code IS NOT DISTINCT FROM y.item_code
        WHERE x.chain_id = a.chain_id AND y.chain_id = b.chain_id)) AS jaccard
FROM n a JOIN n b ON a.chain_id < b.chain_id
"""

_MAKER = """(SELECT item_code, min(CASE WHEN manufacture_name IS NOT NULL AND manufacture_name NOT IN ('', 'None')
              THEN manufacture_name END) AS manufacturer FROM product_dim GROUP BY ALL)"""

MANUFACTURER_LISTING_SHARE_SQL = f"""
WITH l AS (SELECT DISTINCT chain_id, store_id, item_code FROM price_facts
           WHERE chain_id IS NOT NULL AND store_id IS NOT NULL)
SELECT m.manufacturer, count(DISTINCT l.item_code) AS n_items, count(*) AS n_listings,
       count(*) / (SELECT count(*) FROM l) AS share
FROM l LEFT JOIN {_MAKER} m ON m.item_code = l.item_code GROUP BY m.manufacturer
"""

MANUFACTURER_RANK_SQL = f"""
SELECT * FROM (
  SELECT chain_id, manufacturer, n_items, CAST(rank() OVER (PARTITION BY chain_id ORDER BY n_items DESC) AS BIGINT) AS rnk
  FROM (SELECT c.chain_id, m.manufacturer, count(*) AS n_items
        FROM (SELECT DISTINCT chain_id, item_code FROM price_facts WHERE chain_id IS NOT NULL) c
        JOIN {_MAKER} m ON m.item_code = c.item_code WHERE m.manufacturer IS NOT NULL GROUP BY ALL))
WHERE rnk <= 10
"""

_CATEGORY = "(SELECT item_code, min(lower(trim(category))) AS category FROM item_categories GROUP BY ALL)"

CATEGORY_DAILY_INDEX_SQL = f"""
WITH d AS (SELECT c.category, p.item_code, CAST(p.price_update_date AS DATE) AS day, avg(p.item_price) AS price
           FROM price_facts p JOIN {_CATEGORY} c ON c.item_code = p.item_code
           WHERE p.item_price IS NOT NULL AND p.price_update_date IS NOT NULL AND c.category IS NOT NULL GROUP BY ALL),
b AS (SELECT item_code, price AS base FROM d WHERE day = DATE '2025-11-01' AND price > 0)
SELECT category, day, count(*) AS n_items, 100 * avg(price / base) AS index FROM d JOIN b USING (item_code) GROUP BY ALL
"""

CATEGORY_TREND_ROLLUP_SQL = f"""
WITH r AS (SELECT c.category, CAST(date_trunc('week', p.price_update_date) AS DATE) AS week_start, p.item_price
           FROM price_facts p JOIN {_CATEGORY} c ON c.item_code = p.item_code
           WHERE p.item_price IS NOT NULL AND p.price_update_date IS NOT NULL AND c.category IS NOT NULL)
SELECT 'week' AS level, category, week_start, count(*) AS n_rows, avg(item_price) AS avg_price FROM r GROUP BY ALL
UNION ALL SELECT 'category', category, NULL, count(*), avg(item_price) FROM r GROUP BY category
UNION ALL SELECT 'all', NULL, NULL, count(*), avg(item_price) FROM r
"""

CHAIN_STORE_ROLLUP_SQL = """
SELECT 3 AS level, chain_id, sub_chain_id, store_id, count(*) AS n_rows, count(DISTINCT item_code) AS n_items
FROM price_facts GROUP BY chain_id, sub_chain_id, store_id
UNION ALL SELECT 2, chain_id, sub_chain_id, NULL, count(*), count(DISTINCT item_code) FROM price_facts GROUP BY chain_id, sub_chain_id
UNION ALL SELECT 1, chain_id, NULL, NULL, count(*), count(DISTINCT item_code) FROM price_facts GROUP BY chain_id
UNION ALL SELECT 0, NULL, NULL, NULL, count(*), count(DISTINCT item_code) FROM price_facts
"""

CHAIN_CATEGORY_CUBE_SQL = f"""
WITH r AS (SELECT p.chain_id, c.category, p.item_price FROM price_facts p JOIN {_CATEGORY} c ON c.item_code = p.item_code
           WHERE p.chain_id IS NOT NULL AND p.item_price IS NOT NULL AND c.category IS NOT NULL)
SELECT true AS by_chain, true AS by_category, chain_id, category, count(*) AS n_rows, avg(item_price) AS avg_price FROM r GROUP BY ALL
UNION ALL SELECT true, false, chain_id, NULL, count(*), avg(item_price) FROM r GROUP BY chain_id
UNION ALL SELECT false, true, NULL, category, count(*), avg(item_price) FROM r GROUP BY category
UNION ALL SELECT false, false, NULL, NULL, count(*), avg(item_price) FROM r
"""

_CODES = f"""(SELECT item_code FROM product_dim WHERE item_code IS NOT NULL
  UNION SELECT item_code FROM ({VALID_PRICE_ROWS_SQL}) WHERE item_code IS NOT NULL)"""

BARCODE_AUDIT_SQL = f"""
SELECT c.item_code,
  CASE WHEN regexp_full_match(c.item_code, '[0-9]{{13}}') THEN
         CASE WHEN (10 - (list_sum(list_transform(range(1, 13), lambda i: CAST(substr(c.item_code, i, 1) AS INT) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END)) % 10)) % 10
                   = CAST(substr(c.item_code, 13, 1) AS INT) THEN 'ean13' ELSE 'ean13_bad_check' END
       WHEN regexp_full_match(c.item_code, '[0-9]{{1,12}}') THEN 'internal' ELSE 'other' END AS kind,
  EXISTS (SELECT 1 FROM product_dim p WHERE p.item_code = c.item_code) AS in_products,
  (SELECT count(*) FROM ({VALID_PRICE_ROWS_SQL}) v WHERE v.item_code = c.item_code) AS n_price_rows
FROM {_CODES} c
"""

CODE_VARIANT_COLLISIONS_SQL = f"""
SELECT upper(regexp_replace(item_code, '^\\s+|\\s+$', '', 'g')) AS folded_code,
       list_sort(list(item_code)) AS variants, count(*) AS n_variants
FROM {_CODES} GROUP BY 1 HAVING count(*) >= 2
"""

UNNAMED_PRODUCTS_SQL = f"""
SELECT u.item_code,
  (SELECT count(*) FROM ({VALID_PRICE_ROWS_SQL}) v WHERE v.item_code = u.item_code) AS n_feed_rows,
  (SELECT count(*) FROM feed_history h WHERE h.item_code = u.item_code) AS n_history_rows
FROM (SELECT DISTINCT item_code FROM product_dim WHERE item_name IS NULL OR item_name IN ('', 'None')) u
"""

ITEM_FIRST_LAST_SEEN_SQL = """
SELECT item_code, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot,
       count(DISTINCT snapshot) AS n_snapshots, count(*) AS n_rows
FROM feed_history WHERE item_code IS NOT NULL AND item_code <> '' GROUP BY ALL
"""

_SNAP_TIME = "strptime(snapshot, '%Y-%m-%d_%H_%M_%S')"

LATE_PRICE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT line_id, snapshot, chain_id, store_id, item_code, price_update_date,
         epoch({_SNAP_TIME} - price_update_date) / 86400.0 AS lag_days
  FROM ({VALID_PRICE_ROWS_SQL}) WHERE price_update_date IS NOT NULL) WHERE lag_days > 7
"""

CHAIN_FRESHNESS_SQL = f"""
SELECT chain_id, count(*) AS n_rows, count(DISTINCT snapshot) AS n_snapshots, max(snapshot) AS last_snapshot,
       max(price_update_date) AS last_update
FROM ({VALID_PRICE_ROWS_SQL}) WHERE chain_id IS NOT NULL GROUP BY ALL
"""

SNAPSHOT_COMPLETENESS_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_PRICE_ROWS_SQL}) WHERE chain_id IS NOT NULL),
s AS (SELECT DISTINCT snapshot FROM price_lines WHERE NOT contains(file_name, 'store')),
c AS (SELECT DISTINCT chain_id FROM v)
SELECT s.snapshot, c.chain_id, count(v.line_id) AS n_rows, count(v.line_id) > 0 AS present
FROM s CROSS JOIN c LEFT JOIN v ON v.snapshot = s.snapshot AND v.chain_id = c.chain_id GROUP BY ALL
"""

PRICE_UPDATE_LATENCY_SQL = f"""
SELECT chain_id, count(*) AS n,
       CAST(quantile_disc(lat, 0.5) AS BIGINT) AS p50, CAST(quantile_disc(lat, 0.9) AS BIGINT) AS p90,
       max(lat) AS max_latency
FROM (SELECT chain_id, CAST(epoch({_SNAP_TIME} - price_update_date) AS BIGINT) AS lat
      FROM ({VALID_PRICE_ROWS_SQL}) WHERE chain_id IS NOT NULL AND price_update_date IS NOT NULL)
GROUP BY ALL
"""

PRICE_OUTLIERS_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_PRICE_ROWS_SQL}) WHERE item_code IS NOT NULL AND item_price IS NOT NULL),
m AS (SELECT item_code, quantile_disc(item_price, 0.5) AS median_price FROM v GROUP BY ALL)
SELECT line_id, item_code, item_price, median_price, item_price / median_price AS ratio
FROM v JOIN m USING (item_code) WHERE median_price > 0 AND (item_price / median_price > 3 OR item_price / median_price < 1.0 / 3)
"""


PRICE_HISTORY_PER_ITEM_CHAIN_SQL = """
SELECT item_code, chain_id, CAST(price_update_date AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT store_id) AS n_stores, min(item_price) AS min_price, avg(item_price) AS avg_price,
       max(item_price) AS max_price
FROM price_facts WHERE chain_id IS NOT NULL AND item_price IS NOT NULL AND price_update_date IS NOT NULL
GROUP BY ALL
"""

MANUFACTURER_PRICE_TREND_SQL = f"""
SELECT manufacturer, week_start, count(*) AS n_items, sum(n) AS n_rows, avg(p) AS avg_item_price FROM (
  SELECT m.manufacturer, CAST(date_trunc('week', p.price_update_date) AS DATE) AS week_start, p.item_code,
         avg(p.item_price) AS p, count(*) AS n
  FROM price_facts p JOIN {_MAKER} m ON m.item_code = p.item_code
  WHERE p.item_price IS NOT NULL AND p.price_update_date IS NOT NULL AND m.manufacturer IS NOT NULL
  GROUP BY ALL)
GROUP BY ALL
"""

PRICE_FOLLOW_RATE_SQL = f"""
WITH moves AS (SELECT DISTINCT chain_id, item_code, CAST(price_update_date AS DATE) AS day, new_price > old_price AS up
               FROM ({PRICE_CHANGE_EVENTS_SQL})),
sold AS (SELECT DISTINCT chain_id, item_code FROM {_POINTS})
SELECT leader, follower, count(*) AS n_moves, count(*) FILTER (followed) AS n_followed,
       count(*) FILTER (followed) / count(*) AS follow_rate
FROM (SELECT m.chain_id AS leader, s.chain_id AS follower, EXISTS (
        SELECT 1 FROM moves x WHERE x.chain_id = s.chain_id AND x.item_code IS NOT DISTINCT FROM m.item_code
          AND x.up = m.up AND x.day BETWEEN m.day + 1 AND m.day + 7) AS followed
      FROM moves m JOIN sold s ON s.item_code IS NOT DISTINCT FROM m.item_code AND s.chain_id <> m.chain_id)
GROUP BY ALL
"""

CATEGORY_PRICE_SPREAD_SQL = f"""
WITH a AS (SELECT item_code, chain_id, avg(price) AS avg FROM {_CURRENT} GROUP BY ALL),
low AS (SELECT item_code, min(avg) AS low FROM a GROUP BY ALL HAVING count(*) >= 2 AND min(avg) > 0),
cat AS (SELECT item_code, min(lower(trim(category))) AS category FROM item_categories GROUP BY ALL)
SELECT category, chain_id, count(*) AS n_items, 100 * avg(avg / low) AS spread_index
FROM a JOIN low USING (item_code) JOIN cat USING (item_code) WHERE category IS NOT NULL GROUP BY ALL
"""

DASHBOARD_PRICES_SQL = """
WITH p AS (SELECT item_code, min(item_name) FILTER (item_name NOT IN ('', 'None')) AS item_name,
             min(manufacture_name) FILTER (manufacture_name NOT IN ('', 'None')) AS manufacture_name,
             min(manufacture_country) FILTER (manufacture_country NOT IN ('', 'None')) AS manufacture_country
           FROM product_dim GROUP BY ALL),
c AS (SELECT chain_id, min(chain_name) FILTER (chain_name NOT IN ('', 'None')) AS chain_name FROM store_dim GROUP BY ALL),
s AS (SELECT chain_id, store_id, min(store_name) FILTER (store_name NOT IN ('', 'None')) AS store_name,
        min(store_city) FILTER (store_city NOT IN ('', 'None')) AS store_city FROM store_dim GROUP BY ALL),
k AS (SELECT item_code, min(lower(trim(category))) AS category FROM item_categories GROUP BY ALL)
SELECT f.chain_id, chain_name, f.store_id, store_name, store_city, f.item_code, item_name, manufacture_name,
       manufacture_country, category, price_update_date, item_price
FROM price_facts f LEFT JOIN p ON p.item_code = f.item_code LEFT JOIN k ON k.item_code = f.item_code
LEFT JOIN c ON c.chain_id = f.chain_id LEFT JOIN s ON s.chain_id = f.chain_id AND s.store_id = f.store_id
"""
