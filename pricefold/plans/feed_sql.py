"""The feed jobs' results stated in plain SQL (DuckDB dialect), over tables
registered under their input names. They restate each result independently
of the Spark plans and serve as test oracles."""

# Quote-aware split of a price or store line into fields (see pricefold.functions.fields).
_FIELD = r'(?:"(?:[^"]|"")*"|[^"|][^|]*|)'
_SPLIT = (
    "list_transform(regexp_extract_all('|' || line, '\\|(" + _FIELD + ")', 1), "
    "lambda x: nullif(CASE WHEN starts_with(x, '\"') THEN replace(x[2:-2], '\"\"', '\"') ELSE x END, ''))"
)
_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_STAMP = "%Y-%m-%d %H:%M:%S"


def _shape(n: int) -> str:
    return "regexp_full_match(line, '" + _FIELD + r"(?:\|" + _FIELD + "){" + str(n - 1) + "}')"


JUDGED_PRICE_LINES_SQL = f"""
SELECT line_id, snapshot, file_name, line, f,
       CASE WHEN NOT shaped THEN 'field_count'
            WHEN (f[5] IS NOT NULL AND NOT regexp_full_match(f[5], '{_DECIMAL}'))
              OR (f[6] IS NOT NULL AND NOT regexp_full_match(f[6], '{_DECIMAL}')) THEN 'bad_number'
            WHEN f[12] IS NOT NULL AND try_strptime(f[12], '{_STAMP}') IS NULL THEN 'bad_timestamp'
       END AS reason
FROM (SELECT *, CASE WHEN shaped THEN {_SPLIT} END AS f
      FROM (SELECT *, {_shape(12)} AS shaped FROM price_lines
            WHERE NOT contains(file_name, 'store') AND line <> ''))
"""

VALID_PRICE_ROWS_SQL = f"""
SELECT line_id, snapshot, file_name, f[1] AS chain_id, f[2] AS sub_chain_id, f[3] AS store_id,
       f[4] AS item_id, CAST(f[5] AS DOUBLE) AS item_price, CAST(f[6] AS DOUBLE) AS qty,
       f[7] AS manufacture_name, f[8] AS manufacture_country, f[9] AS manufacture_item_desc,
       f[10] AS item_name, f[11] AS item_code, try_strptime(f[12], '{_STAMP}') AS price_update_date
FROM ({JUDGED_PRICE_LINES_SQL}) WHERE reason IS NULL
"""

MALFORMED_PRICE_LINES_SQL = f"""
SELECT line_id, snapshot, file_name, line, reason FROM ({JUDGED_PRICE_LINES_SQL}) WHERE reason IS NOT NULL
"""

VALID_STORE_ROWS_SQL = f"""
SELECT line_id, snapshot, file_name, f[1] AS chain_id, f[2] AS chain_name, f[3] AS store_id,
       f[4] AS store_name, f[5] AS store_address, f[6] AS store_city, f[7] AS store_zipcode
FROM (SELECT *, {_SPLIT} AS f FROM store_lines
      WHERE starts_with(file_name, 'store') AND line <> '' AND {_shape(7)})
"""

LENIENT_HISTORY_ROWS_SQL = f"""
SELECT line_id, snapshot,
       {", ".join(
           f"nullif(f[{i}], '\\N') AS {c}" if c not in ("item_price", "qty", "price_update_date") else (
               f"CASE WHEN regexp_full_match(f[{i}], '{_DECIMAL}') THEN CAST(f[{i}] AS DOUBLE) END AS {c}"
               if c != "price_update_date" else f"try_strptime(f[{i}], '{_STAMP}') AS {c}")
           for i, c in enumerate(["chain_id", "sub_chain_id", "store_id", "item_id", "item_price", "qty",
                                  "manufacture_name", "manufacture_country", "manufacture_item_desc",
                                  "item_name", "item_code", "price_update_date"], start=1))}
FROM (SELECT *, string_split(line, '|') AS f FROM price_lines WHERE NOT contains(file_name, 'store') AND line <> '')
"""

PRICE_FILES_PER_SNAPSHOT_SQL = """
SELECT snapshot, count(DISTINCT file_name) AS n_files, count(*) AS n_lines,
       count(*) FILTER (WHERE line = '') AS n_blank
FROM price_lines WHERE NOT contains(file_name, 'store') GROUP BY snapshot
"""

STORE_FILE_CHOICE_SQL = """
WITH files AS (
  SELECT snapshot, file_name, count(*) FILTER (WHERE line <> '') AS n_lines
  FROM store_lines WHERE starts_with(file_name, 'store') GROUP BY ALL)
SELECT f.snapshot, f.file_name, f.n_lines,
       (SELECT count(*) - 1 FROM files g WHERE g.snapshot = f.snapshot) AS n_other_files
FROM files f
WHERE f.file_name = (SELECT min(file_name) FROM files g WHERE g.snapshot = f.snapshot AND g.n_lines > 0)
"""

FILE_QUALITY_REPORT_SQL = f"""
WITH j AS ({JUDGED_PRICE_LINES_SQL}),
all_lines AS (SELECT snapshot, file_name, count(*) AS n_lines, count(*) FILTER (WHERE line = '') AS n_blank
              FROM price_lines WHERE NOT contains(file_name, 'store') GROUP BY ALL)
SELECT a.snapshot, a.file_name, a.n_lines, a.n_blank,
       count(j.line_id) FILTER (WHERE j.reason IS NULL) AS n_valid,
       count(j.line_id) FILTER (WHERE j.reason IS NOT NULL) AS n_malformed,
       count(j.line_id) FILTER (WHERE j.reason IS NULL AND j.f[11] IS NULL) AS n_null_code,
       count(j.line_id) FILTER (WHERE j.reason IS NULL AND j.f[12] IS NULL) AS n_null_time
FROM all_lines a LEFT JOIN j USING (snapshot, file_name)
GROUP BY a.snapshot, a.file_name, a.n_lines, a.n_blank
"""

NEW_ITEM_CODES_SQL = f"""
SELECT DISTINCT item_code FROM ({VALID_PRICE_ROWS_SQL}) v
WHERE item_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.item_code = v.item_code)
"""

NEW_PRICES_SQL = f"""
SELECT line_id, chain_id, sub_chain_id, store_id, item_id, item_price, qty, item_code, price_update_date
FROM ({VALID_PRICE_ROWS_SQL}) v
WHERE item_code IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM price_facts p WHERE p.chain_id = v.chain_id AND p.store_id = v.store_id
    AND p.item_code = v.item_code AND p.price_update_date = v.price_update_date)
"""

NEW_PRICES_NULL_SAFE_SQL = f"""
SELECT line_id, chain_id, sub_chain_id, store_id, item_id, item_price, qty, item_code, price_update_date
FROM ({VALID_PRICE_ROWS_SQL}) v
WHERE item_code IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM price_facts p WHERE p.chain_id IS NOT DISTINCT FROM v.chain_id
    AND p.store_id IS NOT DISTINCT FROM v.store_id AND p.item_code IS NOT DISTINCT FROM v.item_code
    AND p.price_update_date IS NOT DISTINCT FROM v.price_update_date)
"""

CHOSEN_STORE_ROWS_SQL = f"""
SELECT v.* FROM ({VALID_STORE_ROWS_SQL}) v JOIN ({STORE_FILE_CHOICE_SQL}) c USING (snapshot, file_name)
"""

NEW_STORES_SQL = f"""
SELECT line_id, snapshot, chain_id, chain_name, store_id, store_name, store_address, store_city, store_zipcode
FROM ({CHOSEN_STORE_ROWS_SQL}) v
WHERE chain_id IS NOT NULL AND store_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM store_dim s WHERE s.chain_id = v.chain_id AND s.store_id = v.store_id)
"""

VALUE_FREQUENCY_SQL = """
SELECT item_code, attr, value, count(*) AS n FROM (
  SELECT item_code, 'item_name' AS attr, item_name AS value FROM feed_history WHERE item_code IS NOT NULL
  UNION ALL SELECT item_code, 'manufacture_name', manufacture_name FROM feed_history WHERE item_code IS NOT NULL
  UNION ALL SELECT item_code, 'manufacture_country', manufacture_country FROM feed_history WHERE item_code IS NOT NULL
) GROUP BY ALL
"""

FREQUENCY_RANK_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY item_code, attr ORDER BY n DESC) AS BIGINT) AS rnk
FROM ({VALUE_FREQUENCY_SQL})
"""

TIED_TOP_VALUES_SQL = f"SELECT item_code, attr, value, n FROM ({FREQUENCY_RANK_SQL}) WHERE rnk = 1"

CANONICAL_VALUES_SQL = f"""
SELECT item_code, attr, value, n FROM (
  SELECT *, row_number() OVER (PARTITION BY item_code, attr
            ORDER BY n DESC, CASE WHEN value IS NULL THEN 2 WHEN value = '' THEN 1 ELSE 0 END,
                     value) AS pos
  FROM ({VALUE_FREQUENCY_SQL})) WHERE pos = 1
"""

UPDATE_ITEM_NAME_SQL = f"""
SELECT p.item_code, CASE WHEN w.item_code IS NULL THEN p.item_name ELSE w.value END AS item_name,
       p.manufacture_name, p.manufacture_country, p.manufacture_item_desc
FROM product_dim p LEFT JOIN ({CANONICAL_VALUES_SQL}) w ON w.item_code = p.item_code AND w.attr = 'item_name'
"""

ENHANCED_ITEMS_SQL = f"""
WITH w AS ({CANONICAL_VALUES_SQL})
SELECT p.item_code,
       CASE WHEN a.item_code IS NULL THEN p.item_name ELSE a.value END AS item_name,
       CASE WHEN b.item_code IS NULL THEN p.manufacture_name ELSE b.value END AS manufacture_name,
       CASE WHEN c.item_code IS NULL THEN p.manufacture_country ELSE c.value END AS manufacture_country,
       p.manufacture_item_desc
FROM product_dim p
LEFT JOIN w a ON a.item_code = p.item_code AND a.attr = 'item_name'
LEFT JOIN w b ON b.item_code = p.item_code AND b.attr = 'manufacture_name'
LEFT JOIN w c ON c.item_code = p.item_code AND c.attr = 'manufacture_country'
"""

PRICE_FILE_LINES_SQL = "SELECT line_id, snapshot, file_name, line FROM price_lines WHERE NOT contains(file_name, 'store')"

CHOSEN_STORE_LINES_SQL = f"""
SELECT l.line_id, l.snapshot, l.file_name, l.line FROM store_lines l
JOIN ({STORE_FILE_CHOICE_SQL}) c USING (snapshot, file_name)
"""

ROWS_WITH_CODE_SQL = f"SELECT * FROM ({VALID_PRICE_ROWS_SQL}) WHERE item_code IS NOT NULL"

STORE_ROWS_WITH_KEY_SQL = f"SELECT * FROM ({CHOSEN_STORE_ROWS_SQL}) WHERE chain_id IS NOT NULL AND store_id IS NOT NULL"

PROJECTED_PRICES_SQL = f"""
SELECT line_id, chain_id, sub_chain_id, store_id, item_id, item_price, qty, item_code, price_update_date
FROM ({ROWS_WITH_CODE_SQL})
"""

STORE_KEYS_SQL = "SELECT chain_id, store_id FROM store_dim"

DISTINCT_ITEM_CODES_SQL = f"SELECT DISTINCT item_code FROM ({ROWS_WITH_CODE_SQL})"

PLACEHOLDER_ITEMS_SQL = f"""
SELECT item_code, 'None' AS item_name, 'None' AS manufacture_name, 'None' AS manufacture_country,
       'None' AS manufacture_item_desc FROM ({DISTINCT_ITEM_CODES_SQL})
"""

DELTA_COUNT_SQL = f"SELECT count(*) AS n FROM ({NEW_PRICES_SQL})"

STORE_TABLE_SQL = "SELECT chain_id, chain_name, store_id, store_name, store_address, store_city, store_zipcode FROM store_dim"

PRODUCTS_TWICE_SQL = """
SELECT item_code, item_name, manufacture_name, manufacture_country, manufacture_item_desc FROM product_dim
UNION ALL
SELECT item_code, item_name, manufacture_name, manufacture_country, manufacture_item_desc FROM product_dim
"""

STORE_VERSIONS_SQL = f"""
WITH obs AS (
  SELECT chain_id, store_id, snapshot,
         arg_max(chain_name, line_id) AS chain_name, arg_max(store_name, line_id) AS store_name,
         arg_max(store_address, line_id) AS store_address, arg_max(store_city, line_id) AS store_city,
         arg_max(store_zipcode, line_id) AS store_zipcode
  FROM (SELECT * REPLACE (coalesce(chain_name, chr(0)) AS chain_name, coalesce(store_name, chr(0)) AS store_name,
                          coalesce(store_address, chr(0)) AS store_address, coalesce(store_city, chr(0)) AS store_city,
                          coalesce(store_zipcode, chr(0)) AS store_zipcode)
        FROM ({CHOSEN_STORE_ROWS_SQL}) WHERE chain_id IS NOT NULL AND store_id IS NOT NULL)
  GROUP BY ALL),
marked AS (
  SELECT *, lag((chain_name, store_name, store_address, store_city, store_zipcode))
              OVER (PARTITION BY chain_id, store_id ORDER BY snapshot) AS prev
  FROM obs),
starts AS (
  SELECT * FROM marked
  WHERE prev IS NULL OR prev IS DISTINCT FROM (chain_name, store_name, store_address, store_city, store_zipcode))
SELECT chain_id, store_id, snapshot AS valid_from,
       lead(snapshot) OVER (PARTITION BY chain_id, store_id ORDER BY snapshot) AS valid_to,
       lead(snapshot) OVER (PARTITION BY chain_id, store_id ORDER BY snapshot) IS NULL AS is_current,
       nullif(chain_name, chr(0)) AS chain_name, nullif(store_name, chr(0)) AS store_name,
       nullif(store_address, chr(0)) AS store_address, nullif(store_city, chr(0)) AS store_city,
       nullif(store_zipcode, chr(0)) AS store_zipcode
FROM starts
"""

# The latest delivery merged into the store version table.
STORE_DELIVERY_MERGE_SQL = f"""
WITH d AS (SELECT max(snapshot) AS delivered FROM ({STORE_FILE_CHOICE_SQL})),
listed AS (
  SELECT chain_id, store_id, arg_max({{n: chain_name, s: store_name, a: store_address, c: store_city, z: store_zipcode}}, line_id) AS now
  FROM ({CHOSEN_STORE_ROWS_SQL}), d WHERE snapshot = delivered AND chain_id IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL),
old AS (
  SELECT v.*, now IS NOT NULL AS is_listed, valid_from <= delivered AND (valid_to IS NULL OR valid_to > delivered) AS in_force,
         now IS NOT NULL AND chain_name IS NOT DISTINCT FROM now.n AND store_name IS NOT DISTINCT FROM now.s
           AND store_address IS NOT DISTINCT FROM now.a AND store_city IS NOT DISTINCT FROM now.c
           AND store_zipcode IS NOT DISTINCT FROM now.z AS same
  FROM store_versions v CROSS JOIN d LEFT JOIN listed l ON l.chain_id = v.chain_id AND l.store_id = v.store_id)
SELECT chain_id, store_id, valid_from, CASE WHEN in_force AND is_listed AND NOT same THEN delivered ELSE valid_to END AS valid_to,
       chain_name, store_name, store_address, store_city, store_zipcode,
       CASE WHEN in_force AND is_listed AND NOT same THEN 'closed' ELSE 'kept' END AS action
FROM old, d
UNION ALL
SELECT chain_id, store_id, delivered,
       (SELECT min(o.valid_from) FROM old o WHERE o.chain_id = l.chain_id AND o.store_id = l.store_id AND o.valid_from > delivered),
       now.n, now.s, now.a, now.c, now.z,
       CASE WHEN EXISTS (SELECT 1 FROM old o WHERE o.chain_id = l.chain_id AND o.store_id = l.store_id AND o.in_force)
            THEN 'changed' ELSE 'opened' END
FROM listed l, d
WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.chain_id = l.chain_id AND o.store_id = l.store_id AND o.in_force AND o.same)
"""

# Keys and prices of the rebuilt prices table; its other columns may come from any matching observation.
REBUILT_PRICES_SQL = f"""
WITH seen AS (
  SELECT snapshot, chain_id, store_id, item_code, price_update_date, item_price FROM feed_history
  UNION ALL SELECT snapshot, chain_id, store_id, item_code, price_update_date, item_price FROM ({VALID_PRICE_ROWS_SQL})
  UNION ALL SELECT '', chain_id, store_id, item_code, price_update_date, item_price FROM price_facts),
clean AS (
  SELECT snapshot, nullif(chain_id, '') AS chain_id, nullif(store_id, '') AS store_id, item_code, price_update_date, item_price
  FROM seen WHERE item_code NOT IN ('', 'item_code'))
SELECT chain_id, store_id, item_code, price_update_date,
       arg_min(item_price, item_price) FILTER (snapshot = last) AS item_price
FROM (SELECT *, max(snapshot) FILTER (item_price IS NOT NULL)
                  OVER (PARTITION BY chain_id, store_id, item_code, price_update_date) AS last FROM clean)
GROUP BY ALL
"""
