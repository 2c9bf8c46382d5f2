import math

import duckdb

INPUT_TABLES = ["price_lines", "store_lines", "feed_history", "price_facts", "product_dim", "store_dim", "item_categories", "store_versions"]


def normalized(rows):
    """Rows as sorted tuples with floats rounded, for order-free comparison."""

    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 6)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duckdb_over(data_dir: str):
    """A database whose views are the input tables of a folder."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
