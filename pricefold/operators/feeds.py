"""Routing and parsing of delivered feed lines.

Input everywhere is a *lines* DataFrame: ``line_id, snapshot, file_name, line``,
one row per line of a delivered file (header excluded). The strict parse used
by the import judges each whole line once, so the set of valid rows never
depends on which columns a later step reads. The lenient parse used by the
history keeps every non-blank line and turns bad values into NULL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefold.functions import fields
from pricefold.schemas import PRICE_FIELDS, PRICE_NUMERIC_FIELDS, PRICE_TIME_FIELD, STORE_FIELDS

REASON_FIELD_COUNT = "field_count"
REASON_BAD_NUMBER = "bad_number"
REASON_BAD_TIMESTAMP = "bad_timestamp"


def is_price_file(file_name: Column) -> Column:
    """A price file is any file whose name lacks the lower-case text 'store'."""
    return ~file_name.contains("store")


def is_store_file(file_name: Column) -> Column:
    """A store file is a file whose name starts with 'store' (case-sensitive)."""
    return file_name.startswith("store")


def price_file_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_price_file(F.col("file_name")))


def store_file_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_store_file(F.col("file_name")))


def _once(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """Add ``columns``, each computed exactly once per row.

    A one-element ``inline`` is a barrier the optimizer does not inline
    through, so expressions reading these columns several times reuse the
    value instead of recomputing it (a regex scan of the whole line, say).
    """
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def with_fields(lines: DataFrame, n_fields: int) -> DataFrame:
    """Lines with ``_shaped`` (exactly ``n_fields`` well-formed fields) and
    ``_f0`` .. ``_f<n-1>``: the fields with quotes resolved, NULL when empty
    or when the line is not well-formed. One regex scan per line."""
    cols = list(lines.columns)
    raw = _once(lines, cols, _raw=fields.raw_fields(F.col("line")))
    shaped = _once(raw, cols + ["_raw"], _shaped=fields.tiles_line(F.col("_raw"), F.col("line"), n_fields))
    split = [F.when(F.col("_shaped"), fields.unquote(F.get(F.col("_raw"), i))).alias(f"_f{i}") for i in range(n_fields)]
    return shaped.select(*cols, "_shaped", *split)


def _judged_price_lines(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Price-file lines with a verdict and their 12 typed fields.

    ``reason`` is NULL for a valid (or blank) line. The verdict uses the whole
    line, so a projection of a few columns keeps exactly the same rows. Every
    field is unquoted and every value parsed once per line.
    """
    routed = price_file_lines(lines)
    if not keep_blank:
        routed = routed.where(F.col("line") != "")
    split = with_fields(routed, len(PRICE_FIELDS))
    p, q, t = (F.col(f"_f{PRICE_FIELDS.index(n)}") for n in ("item_price", "qty", PRICE_TIME_FIELD))
    parsed = _once(
        split,
        split.columns,
        _stamp=fields.timestamp_or_null(t),
        _numbers_ok=(p.isNull() | fields.is_decimal(p)) & (q.isNull() | fields.is_decimal(q)),
    )
    reason = (
        F.when(F.col("line") == "", None)
        .when(~F.col("_shaped"), REASON_FIELD_COUNT)
        .when(~F.col("_numbers_ok"), REASON_BAD_NUMBER)
        .when(t.isNotNull() & F.col("_stamp").isNull(), REASON_BAD_TIMESTAMP)
    )

    def typed(position: int, name: str) -> Column:
        if name in PRICE_NUMERIC_FIELDS:
            return F.col(f"_f{position}").try_cast("double").alias(name)
        if name == PRICE_TIME_FIELD:
            return F.col("_stamp").alias(name)
        return F.col(f"_f{position}").alias(name)

    return _once(parsed, list(lines.columns), reason=reason, **{n: typed(i, n) for i, n in enumerate(PRICE_FIELDS)})


def strict_price_rows(lines: DataFrame) -> DataFrame:
    """Valid price rows: ``line_id, snapshot, file_name`` and the 12 typed fields.

    A line is valid when it has exactly 12 well-formed fields, its price and
    quantity are empty or decimal numbers and its update time is empty or a
    real date-time. Empty fields are NULL; text is kept exactly.
    """
    return _judged_price_lines(lines).where(F.col("reason").isNull()).select(
        "line_id", "snapshot", "file_name", *PRICE_FIELDS
    )


def malformed_price_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: non-blank price-file lines the strict parse rejects, with the reason."""
    return _judged_price_lines(lines).where(F.col("reason").isNotNull()).select(
        "line_id", "snapshot", "file_name", "line", "reason"
    )


def strict_store_rows(lines: DataFrame) -> DataFrame:
    """Valid store rows (exactly 7 well-formed fields) of every store file."""
    return (
        with_fields(store_file_lines(lines).where(F.col("line") != ""), len(STORE_FIELDS))
        .where(F.col("_shaped"))
        .select("line_id", "snapshot", "file_name", *[F.col(f"_f{i}").alias(n) for i, n in enumerate(STORE_FIELDS)])
    )


def lenient_history_rows(lines: DataFrame) -> DataFrame:
    """Every non-blank price-file line as the 12 history columns, leniently.

    Fields split on every '|' with no quoting; missing fields are NULL and
    extra ones ignored; '\\N' is NULL while an empty text field stays ''.
    Numbers and times that do not parse become NULL and the row stays.
    """
    f = fields.plain_fields(F.col("line"))

    def column(name: str, position: int) -> Column:
        raw = F.get(F.col("_f"), position)
        text = F.when(raw != fields.NULL_MARKER, raw)
        if name in PRICE_NUMERIC_FIELDS:
            return fields.decimal_or_null(text).alias(name)
        if name == PRICE_TIME_FIELD:
            return fields.timestamp_or_null(text).alias(name)
        return text.alias(name)

    return (
        price_file_lines(lines)
        .where(F.col("line") != "")
        .withColumn("_f", f)
        .select("line_id", "snapshot", *[column(n, i) for i, n in enumerate(PRICE_FIELDS)])
    )


def price_files_per_snapshot(lines: DataFrame) -> DataFrame:
    """Per snapshot with price files: number of price files, lines and blank lines."""
    return (
        price_file_lines(lines)
        .groupBy("snapshot")
        .agg(
            F.count_distinct("file_name").alias("n_files"),
            F.count("*").alias("n_lines"),
            F.count_if(F.col("line") == "").alias("n_blank"),
        )
    )


def file_quality_report(lines: DataFrame) -> DataFrame:
    """Per price file: all, blank, valid and malformed lines, and valid lines missing a code or time.

    One pass and one aggregation; n_lines = n_blank + n_valid + n_malformed.
    """
    judged = _judged_price_lines(lines, keep_blank=True)
    blank = F.col("line") == ""
    valid = ~blank & F.col("reason").isNull()
    code = F.col("item_code")
    when_ = F.col(PRICE_TIME_FIELD)
    return judged.groupBy("snapshot", "file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(blank).alias("n_blank"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(F.col("reason").isNotNull()).alias("n_malformed"),
        F.count_if(valid & code.isNull()).alias("n_null_code"),
        F.count_if(valid & when_.isNull()).alias("n_null_time"),
    )
