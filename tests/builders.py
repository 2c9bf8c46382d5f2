"""Small hand-built inputs. All names, codes and prices here are made up for the tests."""

from pyspark.sql import SparkSession

from pricefold.schemas import HISTORY_SCHEMA, ITEMS_SCHEMA, LINES_SCHEMA, PRICES_SCHEMA, STORES_SCHEMA


def lines(spark: SparkSession, rows):
    """rows: (snapshot, file_name, line); line ids follow the list order."""
    return spark.createDataFrame([(i + 1, s, f, l) for i, (s, f, l) in enumerate(rows)], LINES_SCHEMA)


def price_line(code, price="1.50", when="2016-08-11 12:10:52", chain="1", store="23", name="n", maker="Acme"):
    return "|".join([chain, "1", store, "9", price, "1", maker, "IL", "d", name, code, when])


def empty(spark, schema):
    return spark.createDataFrame([], schema)


SCHEMAS = {"items": ITEMS_SCHEMA, "prices": PRICES_SCHEMA, "stores": STORES_SCHEMA, "history": HISTORY_SCHEMA}
