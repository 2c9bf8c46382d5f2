"""Prices recovered from lines that the strict parse rejects.

A rejected line is cut at every separator, and the pieces are fitted to the header in
the few ways in which lines break: a name held a separator, fields were appended, or
the end is missing. Numbers and times may be written in other common ways. A line is
repaired only if all ways that fit give the same price row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefold.functions import fields
from pricefold.schemas import PRICE_COLUMNS, PRICE_FIELDS

#: From here to the item name a stray separator cuts one field into several.
FIRST_NAME = PRICE_FIELDS.index("manufacture_name")


def plain_number(text: Column) -> Column:
    """A number without a leading currency sign and with a point instead of a decimal comma."""
    return F.regexp_replace(F.regexp_replace(text, "^₪", ""), r"^([+-]?[0-9]+),([0-9]{1,2})\z", "$1.$2")


def plain_time(text: Column) -> Column:
    """'2025-11-16T08:00:00' and '16/11/2025 08:00' in the feeds' own form."""
    text = F.regexp_replace(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T", "$1 ")
    return F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z", "$3-$2-$1 $4:00")


def _reading(pieces: Column, place) -> Column:
    """The price columns if field i of the header is piece ``place(i)``; NULL if they don't fit. Missing pieces are empty."""

    def piece(name: str) -> Column:
        return F.coalesce(F.get(pieces, place(PRICE_FIELDS.index(name))), F.lit(""))

    price, quantity, time = plain_number(piece("item_price")), plain_number(piece("qty")), plain_time(piece("price_update_date"))
    typed = {
        "item_price": fields.decimal_or_null(price), "qty": fields.decimal_or_null(quantity), "price_update_date": fields.timestamp_or_null(time),
    }
    valid = [(text == "") | typed[name].isNotNull() for name, text in (("item_price", price), ("qty", quantity), ("price_update_date", time))]
    row = F.struct(*[typed.get(c, F.nullif(piece(c), F.lit(""))).alias(c) for c in PRICE_COLUMNS])
    return F.when(piece("item_code").rlike(r"^[0-9]+\z") & valid[0] & valid[1] & valid[2], row)


def repaired_price_lines(rejected: DataFrame) -> DataFrame:
    """``rejected(line_id, line)`` -> ``line_id, status`` and the price columns, which are NULL unless ``status`` is 'repaired'.

    'ambiguous' lines have several readings that differ in the price columns,
    'lost' ones have none. However the pieces between the quantity and the item
    code are joined to names, the price columns are the same.
    """
    n_fields = len(PRICE_FIELDS)
    pieces = F.col("pieces")
    extra = F.size(pieces) - n_fields
    as_it_is = _reading(pieces, F.lit)
    names_joined = F.when(extra > 0, _reading(pieces, lambda i: F.lit(i) if i <= FIRST_NAME else extra + i))
    found = F.array_distinct(F.array_compact(F.array(as_it_is, names_joined)))
    status = F.when(F.size("found") == 1, "repaired").when(F.size("found") > 1, "ambiguous").otherwise("lost")
    read = rejected.select("line_id", fields.plain_fields(F.col("line")).alias("pieces")).select("line_id", found.alias("found"))
    row = F.when(F.size("found") == 1, F.get("found", F.lit(0)))
    return read.select("line_id", status.alias("status"), row.alias("row")).select("line_id", "status", *[F.col(f"row.{c}").alias(c) for c in PRICE_COLUMNS])
