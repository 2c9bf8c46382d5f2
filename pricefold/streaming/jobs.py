"""Streaming jobs over landed line files."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricefold.operators import deltas, feeds
from pricefold.schemas import HISTORY_COLUMNS, LINES_SCHEMA, PRICE_COLUMNS, PRICE_KEY
from pricefold.sources.history import HistoryTable
from pricefold.sources.tables import ParquetTables


def line_stream(
    spark: SparkSession, folder: str, name_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """New Parquet line files in ``folder`` (those matching ``name_glob``) as a stream."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume everything, surfacing errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# How a stream is triggered unless the caller says otherwise: consume every
# file that has landed, then stop. Pass for example {"processingTime": "5 minutes"}
# to keep a job running as deliveries arrive.
DEFAULT_TRIGGER = {"availableNow": True}


def stream_tag(spark: SparkSession) -> str:
    """What the tags of the running stream's writes begin with. A stream keeps
    its id when it restarts from its checkpoint; another stream has another."""
    return f"stream-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-"


def _start(df_writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return df_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


# -- prices -----------------------------------------------------------------------


STREAM_KEYS = "stream_price_keys"
STREAM_KEYS_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampNTZType() if c == "price_update_date" else T.StringType()) for c in PRICE_KEY]
    + [T.StructField("snapshot", T.StringType())]
)


def snapshot_new_prices(rows: DataFrame, prices_before: DataFrame, streamed_keys: DataFrame) -> DataFrame:
    """Rows whose key is neither in the table as it stood before the stream nor
    among keys the stream appended for an earlier snapshot. Within the batch,
    a key without NULLs keeps only its earliest snapshot's rows (all repeats);
    a row with a NULL key part matches nothing and is always kept."""
    candidates = rows.join(prices_before.select(*PRICE_KEY), PRICE_KEY, "left_anti")
    earlier = streamed_keys.select(*PRICE_KEY, F.col("snapshot").alias("_s")).alias("k")
    cond = [candidates[c] == earlier[c] for c in PRICE_KEY] + [earlier["_s"] < candidates["snapshot"]]
    candidates = candidates.join(earlier, cond, "left_anti")
    complete = F.lit(True)
    for c in PRICE_KEY:
        complete = complete & F.col(c).isNotNull()
    keyed = deltas.first_listing_wins(candidates.where(complete), PRICE_KEY)
    return keyed.unionByName(candidates.where(~complete))


def import_prices_stream(
    lines: DataFrame,
    tables: ParquetTables,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each micro-batch's new price rows, and placeholder products for
    its new codes, to the target tables. The keys the stream appended, with
    their snapshot, are kept as state so that a snapshot split over several
    batches keeps all repeats of its new keys."""
    tables.schemas.setdefault(STREAM_KEYS, STREAM_KEYS_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = stream_tag(batch.sparkSession)
        tag = f"{own}{batch_id}"
        rows = deltas.with_item_code(feeds.strict_price_rows(batch))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        items_before = tables.read("product_dim", exclude_tag=tag)
        prices_before = deltas.within_times_of(tables.read("price_facts", exclude_prefix=own), rows)
        streamed = tables.read(STREAM_KEYS, exclude_tag=tag)
        added = snapshot_new_prices(rows.select("snapshot", *PRICE_COLUMNS), prices_before, streamed)
        added = added.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tables.append("product_dim", deltas.placeholder_items(deltas.new_item_codes(rows, items_before)), tag)
            tables.append("price_facts", added.select(*PRICE_COLUMNS), tag)
            tables.append(STREAM_KEYS, added.select(*PRICE_KEY, "snapshot"), tag)
        finally:
            added.unpersist()
            rows.unpersist()

    return _start(lines.writeStream.foreachBatch(write_batch), checkpoint, trigger)


# -- history ----------------------------------------------------------------------


def load_history_stream(
    lines: DataFrame,
    history: HistoryTable,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each landed line, leniently parsed, to the history, beside what it
    holds. A batch that runs again after a stop is not loaded twice."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = feeds.lenient_history_rows(batch).select(*HISTORY_COLUMNS)
        history.append(rows, f"{stream_tag(batch.sparkSession)}{batch_id}")

    return _start(lines.writeStream.foreachBatch(write_batch), checkpoint, trigger)


# -- alerts -----------------------------------------------------------------------


def new_item_alerts_stream(
    lines: DataFrame,
    items: DataFrame,
    alerts: ParquetTables,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """One alert per code absent from ``items``: its first snapshot, the smallest
    line id there and that row's chain. The alert table is the state: each
    batch merges its codes' earliest rows into it by code, so a code has one
    alert whatever the batch boundaries."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"{stream_tag(batch.sparkSession)}{batch_id}"
        rows = deltas.with_item_code(feeds.strict_price_rows(batch)).join(
            items.select("item_code"), "item_code", "left_anti"
        )
        fresh = rows.select("item_code", F.struct("snapshot", "line_id", "chain_id").alias("_f"))
        raised = alerts.read("alerts", exclude_tag=tag).select(
            "item_code", F.struct(F.col("first_snapshot").alias("snapshot"), F.col("first_line_id").alias("line_id"),
                                  "chain_id").alias("_f")
        )
        merged = (
            raised.unionByName(fresh)
            .groupBy("item_code")
            .agg(F.min("_f").alias("_f"))
            .select("item_code", F.col("_f.snapshot").alias("first_snapshot"),
                    F.col("_f.line_id").alias("first_line_id"), F.col("_f.chain_id").alias("chain_id"))
        )
        alerts.replace("alerts", merged, tag)

    return _start(lines.writeStream.foreachBatch(write_batch), checkpoint, trigger)


SERIES = ["chain_id", "store_id", "item_code"]


def _same_series(rows: DataFrame, series: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on the series key where NULL parts match NULL, as the
    series grouping treats them."""
    other = series.select(*[F.col(c).alias(f"_s_{c}") for c in SERIES])
    cond = [rows[c].eqNullSafe(other[f"_s_{c}"]) for c in SERIES]
    return rows.join(other, cond, how)


def drop_alerts(observations: DataFrame, threshold: float) -> DataFrame:
    """Rows priced below ``threshold`` times the series' previous observation,
    in the order of update time, then line id.

    Repeated observations are the expected hot spot, so rows are first
    reduced to one point per series and time (a partial aggregate): the first
    row of a time follows the last row of the previous time, found with a
    window over points only. Within one time, rows can alert against each
    other only if their prices differ; just those times are ordered row by row.
    """
    point = ["chain_id", "store_id", "item_code", "price_update_date"]
    out = ["line_id", *point, "prev_price", "item_price", "drop_ratio"]
    points = observations.groupBy(*point).agg(
        F.min("line_id").alias("_first_line"),
        F.min_by("item_price", "line_id").alias("_first_price"),
        F.max_by("item_price", "line_id").alias("_last_price"),
        (F.min("item_price") != F.max("item_price")).alias("_mixed"),
    )
    w = Window.partitionBy(*SERIES).orderBy("price_update_date")
    across = (
        points.withColumn("prev_price", F.lag("_last_price").over(w))
        .select(*point, F.col("_first_line").alias("line_id"), "prev_price", F.col("_first_price").alias("item_price"))
    )
    mixed = points.where("_mixed").select(*point)
    within = (
        _same_point(observations, mixed)
        .withColumn("prev_price", F.lag("item_price").over(Window.partitionBy(*point).orderBy("line_id")))
        .where(F.col("prev_price").isNotNull())
        .select("line_id", *point, "prev_price", "item_price")
    )
    return (
        across.unionByName(within)
        .where(F.col("prev_price") > 0)
        .withColumn("drop_ratio", F.col("item_price") / F.col("prev_price"))
        .where(F.col("drop_ratio") < threshold)
        .select(*out)
    )


def _same_point(rows: DataFrame, points: DataFrame) -> DataFrame:
    """Rows at the given (series, time) points, NULL parts matching NULL."""
    key = [*SERIES, "price_update_date"]
    other = points.select(*[F.col(c).alias(f"_p_{c}") for c in key])
    return rows.join(other, [rows[c].eqNullSafe(other[f"_p_{c}"]) for c in key], "left_semi")


def price_drop_alerts_stream(
    lines: DataFrame,
    state: ParquetTables,
    checkpoint: str,
    threshold: float = 0.85,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep every series' observations as state; per batch, recompute the
    alerts of the series it touched, so a late row is placed by its update
    time and can change its successor's alert."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"{stream_tag(batch.sparkSession)}{batch_id}"
        rows = deltas.with_item_code(feeds.strict_price_rows(batch)).where(
            F.col("item_price").isNotNull() & F.col("price_update_date").isNotNull()
        ).select("line_id", *SERIES, "price_update_date", "item_price")
        state.append("observations", rows, tag)
        observed = state.read("observations")
        touched = rows.select(*SERIES).distinct()
        recomputed = drop_alerts(_same_series(observed, touched, "left_semi"), threshold)
        kept = _same_series(state.read("drop_alerts"), touched, "left_anti")
        state.replace("drop_alerts", kept.unionByName(recomputed), tag)

    return _start(lines.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def listing_counts_stream(
    lines: DataFrame,
    results: ParquetTables,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Rows per chain and hour of update time as a streaming aggregate. No
    watermark: a row of any lateness updates its window. The state is one
    counter per chain and hour; each batch republishes the whole result."""
    rows = feeds.strict_price_rows(lines).where(F.col("chain_id").isNotNull() & F.col("price_update_date").isNotNull())
    counts = rows.groupBy("chain_id", F.window("price_update_date", "1 hour").alias("w")).agg(F.count("*").alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("chain_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
        results.replace("listing_counts", out, f"{stream_tag(batch.sparkSession)}{batch_id}")

    return _start(counts.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint, trigger)


def latest_price_stream(
    lines: DataFrame,
    results: ParquetTables,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert each batch into a table of the latest price per series. Merging
    takes the greatest (update time, snapshot, line id), so a late row never
    replaces a newer one and replaying a batch changes nothing."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = feeds.strict_price_rows(batch).where(
            F.col("chain_id").isNotNull() & F.col("store_id").isNotNull()
            & F.col("item_code").isNotNull() & F.col("price_update_date").isNotNull()
        ).select(*SERIES, "price_update_date", "snapshot", "line_id", "item_price")
        merged = latest_rows(results.read("latest_prices").unionByName(rows))
        results.replace("latest_prices", merged, f"{stream_tag(batch.sparkSession)}{batch_id}")

    return _start(lines.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def latest_rows(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("price_update_date", "snapshot", "line_id", "item_price"))
    return rows.groupBy(*SERIES).agg(best.alias("_b")).select(
        *SERIES, "_b.price_update_date", "_b.item_price", "_b.snapshot", "_b.line_id"
    )

