"""Incremental versions of the demand, coverage and ingest reports.

Every report is a Structured Streaming query over a folder where order-line
files or order-API page files arrive.  Running state lives in the state store
under the query's checkpoint location; results go to a keyed upsert log (see
``keyed_log``) or a file sink, both idempotent per micro-batch, so a query
stopped at any point resumes from its checkpoint without loss or duplicates.
No watermark drops late order lines where a report must count them whatever
their delay; state then grows with keys (SKU x day), not with rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.parsing import (
    clean_text_key, event_time, parse_decimal_or_zero, parse_wall_clock,
)
from shelfcast.operators import pages as PG
from shelfcast.operators import planning as PL
from shelfcast.operators.demand import sales_summary
from shelfcast.operators.orders import RAW_ORDER_COLUMNS, sales_events
from shelfcast.sources import order_history
from shelfcast.sources.tables import ORDER_LINES_SCHEMA, ORDER_PAGES_SCHEMA
from shelfcast.streaming import keyed_log

DAILY_DDL = "sku string, order_date date, quantity double"
SUMMARY_DDL = ("sku string, avg_daily_sales double, days_sold bigint, total_quantity double, "
               "first_date date, last_date date")
COVERAGE_DDL = ("sku string, stock_source string, on_hand double, avg_daily_sales double, "
                "days_sold bigint, days_coverage double, active boolean")
RUN_DDL = ("run_id bigint, slice_from string, slice_to string, pages bigint, orders bigint, "
           "lines bigint, failed boolean, error_status int, first_fetched_at timestamp_ntz")
POINT_DDL = "sku string, created_at timestamp_ntz, quantity double, order_month date"
VELOCITY_DDL = "sku string, units_per_day double, window_end timestamp_ntz"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.parquet",
                files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` matching ``pattern`` as a stream, oldest file first.

    All waiting files make one micro-batch unless ``files_per_trigger`` limits them.
    """
    stream = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(folder)


def order_line_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                      files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, ORDER_LINES_SCHEMA, pattern, files_per_trigger)


def order_page_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                      files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, ORDER_PAGES_SCHEMA, pattern, files_per_trigger)


def _start(df: DataFrame, checkpoint: str, handler, mode: str = "update",
           trigger: dict | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_daily_sales(lines: DataFrame, sink: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Daily units per (sku, order_date), updated in place as lines arrive, late ones too."""
    return _start(_daily_stream(lines), checkpoint, lambda df, bid: keyed_log.write_batch(df, bid, sink),
                  trigger=trigger)


def current_daily_sales(spark: SparkSession, sink: str) -> DataFrame:
    return keyed_log.current(spark, sink, DAILY_DDL, ["sku", "order_date"])


def _daily_stream(lines: DataFrame) -> DataFrame:
    """Running units per (sku, order_date); each micro-batch gives the days it changed."""
    return (sales_events(lines).groupBy("sku", F.to_date("created_at").alias("order_date"))
            .agg(F.sum("quantity").alias("quantity")))


def _changed_summaries(updates: DataFrame, batch_id: int, day_log: str) -> DataFrame:
    """Log the changed days and summarise the SKUs they belong to.

    Lines are summed per SKU and day before they meet their SKU, so a best seller
    costs one row per selling day, not one per line.
    """
    keyed_log.write_batch(updates, batch_id, day_log)
    log = keyed_log.read_log(updates.sparkSession, day_log, DAILY_DDL).where(
        F.col(keyed_log.BATCH) <= batch_id)
    changed = log.where(F.col(keyed_log.BATCH) == batch_id).select("sku").distinct()
    days = keyed_log.latest_rows(log.join(changed, "sku", "left_semi"), ["sku", "order_date"])
    return sales_summary(days)


def start_sku_summary(lines: DataFrame, sink: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Average daily sales and selling days per SKU, kept current as lines arrive."""
    def handle(updates: DataFrame, batch_id: int) -> None:
        keyed_log.write_batch(_changed_summaries(updates, batch_id, f"{sink}/days"), batch_id,
                              f"{sink}/summary")

    return _start(_daily_stream(lines), checkpoint, handle, trigger=trigger)


def current_sku_summary(spark: SparkSession, sink: str) -> DataFrame:
    return keyed_log.current(spark, f"{sink}/summary", SUMMARY_DDL, ["sku"])


def _coverage_rows(stock: DataFrame, summary: DataFrame, coverage_days: float) -> DataFrame:
    cov = PL.stock_coverage(stock, summary)
    return cov.select("sku", "stock_source", "on_hand", "avg_daily_sales",
                      F.col("days_sold").cast("bigint").alias("days_sold"), "days_coverage",
                      (F.col("days_coverage") < coverage_days).alias("active"))


def start_coverage_alerts(lines: DataFrame, stock: DataFrame, sink: str, checkpoint: str,
                          coverage_days: float = PL.COVERAGE_DAYS,
                          trigger: dict | None = None) -> StreamingQuery:
    """Low-coverage flags for stock rows, refreshed for each SKU whose sales change.

    Before the stream starts every stock row is written with no sales (a
    baseline); each micro-batch then rewrites the stock rows of the SKUs whose
    summaries changed.  ``stock`` is a static table read once.
    """
    spark = stock.sparkSession
    empty = spark.createDataFrame([], SUMMARY_DDL)
    keyed_log.write_batch(_coverage_rows(stock, empty, coverage_days), -1, f"{sink}/coverage")

    def handle(updates: DataFrame, batch_id: int) -> None:
        changed = _changed_summaries(updates, batch_id, f"{sink}/days")
        sold = stock.join(changed.select("sku"), "sku", "left_semi")
        keyed_log.write_batch(_coverage_rows(sold, changed, coverage_days), batch_id, f"{sink}/coverage")

    return _start(_daily_stream(lines), checkpoint, handle, trigger=trigger)


def current_coverage_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Stock rows currently under the coverage threshold."""
    return (keyed_log.current(spark, f"{sink}/coverage", COVERAGE_DDL, ["sku"])
            .where("active").drop("active"))


def start_velocity(lines: DataFrame, sink: str, checkpoint: str, days: int = 30,
                   trigger: dict | None = None) -> StreamingQuery:
    """Units per day over the last ``days`` days before the latest order time seen.

    Per-(sku, time) sums are kept in state only while they can still fall in
    the window: the event-time watermark trails the latest time by ``days``
    days, so a line older than that could never count again and is dropped.
    Each micro-batch logs the changed sums by order month and rewrites the
    per-SKU velocity from the months that overlap the window only.
    """
    spark = lines.sparkSession
    points = (lines.select(clean_text_key("sku").alias("sku"),
                           parse_wall_clock("created_at").alias("created_at"),
                           parse_decimal_or_zero("quantity").alias("quantity"))
              .where(F.col("created_at").isNotNull())
              .withColumn("_event", event_time("created_at"))
              # A row exactly at the watermark is dropped, one on the window's start still counts.
              .withWatermark("_event", f"{days * 86400 + 1} seconds")
              .groupBy("sku", "_event", "created_at").agg(F.sum("quantity").alias("quantity"))
              .drop("_event"))
    point_log = f"{sink}/points"
    snap_log = f"{sink}/velocity"

    def handle(updates: DataFrame, batch_id: int) -> None:
        updates = (updates.withColumn("order_month", F.trunc(F.to_date("created_at"), "month"))
                   .repartition("order_month").persist())
        keyed_log.write_batch(updates, batch_id, point_log, partition_by=["order_month"])
        previous = keyed_log.read_log(spark, snap_log, VELOCITY_DDL, before_batch=batch_id)
        ends = [r[0] for r in previous.agg(F.max("window_end")).collect() if r[0] is not None]
        ends += [r[0] for r in updates.agg(F.max("created_at")).collect() if r[0] is not None]
        updates.unpersist()
        if not ends:
            return
        end = max(ends)
        start = end - dt.timedelta(days=days)
        recent = keyed_log.latest_rows(
            keyed_log.read_log(spark, point_log, POINT_DDL)
            .where((F.col("order_month") >= F.lit(start.date().replace(day=1)))
                   & (F.col("_batch") <= batch_id)),
            ["sku", "created_at"])
        snapshot = (recent.where(F.col("sku").isNotNull() & (F.col("created_at") >= F.lit(start)))
                    .groupBy("sku").agg((F.sum("quantity") / F.lit(float(days))).alias("units_per_day"))
                    .withColumn("window_end", F.lit(end).cast("timestamp_ntz"))
                    .unionByName(spark.createDataFrame([(None, None, end)], VELOCITY_DDL)))
        keyed_log.write_batch(snapshot, batch_id, snap_log)

    return _start(points, checkpoint, handle, trigger=trigger)


def current_velocity(spark: SparkSession, sink: str) -> DataFrame:
    """Velocity rows of the newest snapshot."""
    log = keyed_log.read_log(spark, f"{sink}/velocity", VELOCITY_DDL)
    newest = log.agg(F.max("_batch").alias("_top"))
    return (log.join(F.broadcast(newest), F.col("_batch") == F.col("_top"))
            .where(F.col("sku").isNotNull())
            .select("sku", "units_per_day"))


def start_order_dedup(lines: DataFrame, sink: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Emit each distinct order line once; copies are dropped whatever their delay.

    Every distinct line stays in state, so the state lives in RocksDB, on disk, not on the heap.
    """
    distinct = lines.select(*RAW_ORDER_COLUMNS).dropDuplicates(RAW_ORDER_COLUMNS)
    writer = (distinct.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    conf = lines.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)        # a query keeps the store that it starts with
    try:
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        conf.set(STATE_STORE, before)


def start_run_report(pages: DataFrame, sink: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Per-run page, order and line counts and failure status, updated per run."""
    return _start(PG.run_outcomes(pages), checkpoint,
                  lambda df, bid: keyed_log.write_batch(df, bid, sink), trigger=trigger)


def current_run_report(spark: SparkSession, sink: str) -> DataFrame:
    return keyed_log.current(spark, sink, RUN_DDL, ["run_id"])


def complete_successful_runs(staged: DataFrame) -> DataFrame:
    """Runs whose pages 1..n have all arrived, the last without a next link, all status 200."""
    return (staged.groupBy("run_id")
            .agg(F.countDistinct("page_no").alias("_pages"),
                 F.max("page_no").alias("_last_no"),
                 F.max((F.col("status") == 200) & F.col("next_link").isNull()).alias("_has_last"),
                 F.max(F.col("status") != 200).alias("_failed"))
            .where(F.col("_has_last") & ~F.col("_failed") & (F.col("_pages") == F.col("_last_no")))
            .select("run_id"))


def start_order_ingest(pages: DataFrame, history_dir: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Merge arriving order pages into the keyed order history, run by complete run.

    Pages are staged per micro-batch; a run is merged once all its pages are
    staged and all have status 200, and is recorded as committed in the
    history, so a replayed batch or a restart never applies a run twice.
    """
    spark = pages.sparkSession
    staging = f"{history_dir}/_staged_pages"

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed_log.write_batch(batch, batch_id, staging)
        staged = spark.read.parquet(staging).where(F.col("_batch") <= batch_id).drop("_batch")
        done = order_history.committed_runs(spark, history_dir)
        ready = sorted(r["run_id"] for r in complete_successful_runs(staged).collect()
                       if r["run_id"] not in done)
        if ready:
            order_history.write_runs(spark, PG.page_orders(staged.where(F.col("run_id").isin(ready))),
                                     ready, history_dir)

    return _start(pages, checkpoint, handle, mode="append", trigger=trigger)
