"""Classification of item codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ean13_check_ok(code: Column) -> Column:
    """For a 13-digit code: whether digit 13 equals (10 - s mod 10) mod 10, with
    s the sum of the first 12 digits weighted 1, 3, 1, 3, ... from the left."""
    weighted = F.aggregate(
        F.sequence(F.lit(1), F.lit(12)),
        F.lit(0),
        lambda acc, i: acc + code.substr(i, F.lit(1)).try_cast("int") * F.when(i % 2 == 1, 1).otherwise(3),
    )
    return (F.lit(10) - weighted % 10) % 10 == code.substr(13, 1).try_cast("int")


def code_kind(code: Column) -> Column:
    """'ean13', 'ean13_bad_check', 'internal' (1 to 12 digits) or 'other'."""
    thirteen = code.rlike(r"^[0-9]{13}\z")
    return (
        F.when(thirteen & ean13_check_ok(code), "ean13")
        .when(thirteen, "ean13_bad_check")
        .when(code.rlike(r"^[0-9]{1,12}\z"), "internal")
        .otherwise("other")
    )
