"""Streaming ingest of order-line exports.

Two Structured Streaming jobs read new export files as they land:

* :func:`start_line_items_incremental` keeps the clean sale-line table
  current.  Every micro-batch is prepared exactly as the batch
  ``line_items`` job prepares a whole table, then inserted keyed by
  ``line_id``: rows whose ``line_id`` is already in the table are skipped,
  so a re-exported copy neither adds nor changes a row, and a batch that is
  replayed after a failure adds nothing twice.  The table is partitioned by
  payment month and copies share their payment time, so the key check
  reads only the months a batch touches.  Rejected lines go to a second
  table, once per ``line_id``, partitioned by rejection reason (copies share
  their values, hence their reason).
* :func:`start_streaming_daily_sales` keeps per-date sales, units and
  distinct orders current, exactly.  Each kept line yields two records, a
  line record keyed by ``line_id`` and an order record keyed by paid date
  and ``order_name``; one ``dropDuplicatesWithinWatermark`` on those keys,
  under an event-time watermark on ``exported_at``, keeps the first of each.
  A line is exported at most 45 days after payment, so two records with one
  key are at most 46 days apart and the state only holds the keys of the
  last weeks of exports.  One aggregation by paid date, in update mode, sums
  sales and units over line records and counts order records; each
  micro-batch appends its updated date rows to a log keyed by batch id, and
  the current table is the latest row per date.

Progress lives in the checkpoint folder of each query, so a stopped job
restarts where it left off.  The stateful operators use the RocksDB state
store, which keeps state off the JVM heap.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.lines import (LINE_ITEM_COLUMNS, REASONS, kept_lines, line_items, line_items_of, rejected_lines, rejected_lines_of,
                                    typed_lines)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A line is exported at most 45 days after payment, so copies of a line, and
# lines of one order on one paid date, are exported at most 46 days apart.
DEDUP_DELAY = "46 days"
MONTH_COL = "paid_month"
REASON_COL = "reason"


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Session settings for the start of a query with state; the query keeps them.

    Every partition of the state is loaded and saved in each micro-batch, however
    few its rows, so there are two per core at most.  The first start fixes their
    number.  A batch saves its changes only, and outdated keys leave with the next
    exports instead of in a batch of their own.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    wanted = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        "spark.sql.shuffle.partitions": str(partitions),
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _line_schema(spark: SparkSession, order_lines_schema: T.StructType) -> T.StructType:
    empty = spark.createDataFrame([], order_lines_schema)
    out = line_items(empty).withColumn(MONTH_COL, F.lit(None).cast("date"))
    return out.schema


def _reject_schema(spark: SparkSession, order_lines_schema: T.StructType) -> T.StructType:
    return rejected_lines(spark.createDataFrame([], order_lines_schema)).schema


def _insert_new(batch: DataFrame, parts: list, table_dir: str, schema: T.StructType, part_col: str) -> None:
    """Append the rows of ``batch`` whose line_id is not yet in the table; all of them belong to ``parts``."""
    spark = batch.sparkSession
    if not parts:
        return
    existing = (spark.read.schema(schema).parquet(table_dir)
                .where(F.col(part_col).isin(parts)).select("line_id"))
    fresh = batch.join(existing, "line_id", "left_anti")
    fresh.write.mode("append").partitionBy(part_col).parquet(table_dir)


def _init_table(spark: SparkSession, path: str, schema: T.StructType, part_col: str) -> None:
    (spark.createDataFrame([], schema).write.mode("append").partitionBy(part_col)
     .parquet(path))


def start_line_items_incremental(stream: DataFrame, table_dir: str, rejects_dir: str,
                                 checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the upsert of clean sale lines from a stream of raw order lines."""
    spark = stream.sparkSession
    line_schema = _line_schema(spark, stream.schema)
    reject_schema = _reject_schema(spark, stream.schema)
    _init_table(spark, table_dir, line_schema, MONTH_COL)
    _init_table(spark, rejects_dir, reject_schema, REASON_COL)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Payment times are parsed once a batch, for both tables.
        typed = typed_lines(batch).persist()
        month = F.trunc("paid_at", "month")
        months = [r[0] for r in typed.where("paid_at IS NOT NULL").select(month).distinct().collect()]
        _insert_new(line_items_of(typed).withColumn(MONTH_COL, month), months, table_dir, line_schema, MONTH_COL)
        _insert_new(rejected_lines_of(typed), REASONS, rejects_dir, reject_schema, REASON_COL)
        typed.unpersist()

    writer = (stream.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_line_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean sale-line table kept by :func:`start_line_items_incremental`."""
    return spark.read.parquet(table_dir).select(*LINE_ITEM_COLUMNS)


def read_rejects_table(spark: SparkSession, rejects_dir: str) -> DataFrame:
    return spark.read.parquet(rejects_dir).select("line_id", "paid_at_text", "reason")


def daily_updates(stream: DataFrame) -> DataFrame:
    """Per paid date: sales, units and distinct orders, as a streaming aggregate."""
    kept = kept_lines(stream.withWatermark("exported_at", DEDUP_DELAY), "exported_at")
    date = F.to_date("paid_at")
    records = kept.select(
        "exported_at", date.alias("date"),
        (F.col("quantity") * F.col("price")).alias("sales"), "quantity",
        F.explode(F.array(
            F.struct(F.lit("line").alias("kind"), F.col("line_id").cast("string").alias("key")),
            F.struct(F.lit("order").alias("kind"), F.col("order_name").alias("key")),
        )).alias("r"))
    first = (records.select("exported_at", "date", "sales", "quantity", "r.kind", "r.key")
             .dropDuplicatesWithinWatermark(["kind", "key", "date"]))
    is_line = F.col("kind") == "line"
    return (first.groupBy("date")
            .agg(F.sum(F.when(is_line, F.col("sales"))).alias("sales"),
                 F.count_if(~is_line).alias("orders"),
                 F.sum(F.when(is_line, F.col("quantity"))).alias("units")))


def start_streaming_daily_sales(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                                available_now: bool = True) -> StreamingQuery:
    """Start the daily rollup; updated date rows are appended per batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").parquet(f"{out_dir}/batch_id={int(batch_id)}"))

    writer = (daily_updates(stream).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with _state_settings(stream.sparkSession):
        return writer.start()


def read_daily_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest row per date over the update log written by the daily job."""
    log = spark.read.parquet(out_dir)
    latest = F.row_number().over(Window.partitionBy("date").orderBy(F.col("batch_id").desc()))
    return (log.withColumn("_n", latest).where("_n = 1")
            .select("date", "sales", F.col("orders").cast("long").alias("orders"),
                    F.col("units").cast("long").alias("units")))
