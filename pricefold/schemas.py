"""Column lists, types and keys of the feeds and the target tables."""

from pyspark.sql import types as T

# Header fields of a price file, in file order.
PRICE_FIELDS = [
    "chain_id",
    "sub_chain_id",
    "store_id",
    "item_id",
    "item_price",
    "qty",
    "manufacture_name",
    "manufacture_country",
    "manufacture_item_desc",
    "item_name",
    "item_code",
    "price_update_date",
]
PRICE_NUMERIC_FIELDS = ["item_price", "qty"]
PRICE_TIME_FIELD = "price_update_date"

# Header fields of a store file, in file order.
STORE_FIELDS = [
    "chain_id",
    "chain_name",
    "store_id",
    "store_name",
    "store_address",
    "store_city",
    "store_zipcode",
]
STORE_ATTRIBUTES = STORE_FIELDS[:2] + STORE_FIELDS[3:]
STORE_VERSION_ATTRIBUTES = ["chain_name", "store_name", "store_address", "store_city", "store_zipcode"]

# Target tables.
PRICE_COLUMNS = [
    "chain_id",
    "sub_chain_id",
    "store_id",
    "item_id",
    "item_price",
    "qty",
    "item_code",
    "price_update_date",
]
PRICE_KEY = ["chain_id", "store_id", "item_code", "price_update_date"]
ITEM_COLUMNS = [
    "item_code",
    "item_name",
    "manufacture_name",
    "manufacture_country",
    "manufacture_item_desc",
]
ITEM_ATTRIBUTES = ITEM_COLUMNS[1:]
# The attributes that the history vote settles; manufacture_item_desc is never voted on.
VOTED_ATTRIBUTES = ["item_name", "manufacture_name", "manufacture_country"]
STORE_KEY = ["chain_id", "store_id"]
HISTORY_COLUMNS = ["snapshot"] + PRICE_FIELDS

# Placeholder written into the four attributes of a product first seen in a feed.
PLACEHOLDER = "None"

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def _field_type(name: str) -> T.DataType:
    if name in PRICE_NUMERIC_FIELDS:
        return T.DoubleType()
    if name == PRICE_TIME_FIELD:
        return T.TimestampNTZType()
    return T.StringType()


PRICES_SCHEMA = T.StructType([T.StructField(c, _field_type(c)) for c in PRICE_COLUMNS])
ITEMS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ITEM_COLUMNS])
STORES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STORE_FIELDS])
HISTORY_SCHEMA = T.StructType(
    [T.StructField("snapshot", T.StringType())] + [T.StructField(c, _field_type(c)) for c in PRICE_FIELDS]
)
