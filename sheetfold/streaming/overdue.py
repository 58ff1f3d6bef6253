"""Alerts for collected orders that get no result in time.

Each micro-batch appends what its own sheets tell about an order: when and where
its collection first became known, and when its first result came.  The smallest
times over all batches are the order's state, so a batch that runs again changes
nothing.  The clock is the arrival of sheets, whatever they hold, so a replay
raises the same alerts as the live run.  Alerts that stand in the log are not
written again, also across restarts.

An order's times stay after the result, because a later sheet may repeat the
order, which must not raise an alert again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetfold.functions.text import strip_whitespace
from sheetfold.operators.conform import conform_sheets
from sheetfold.sources.config import RecordSchema

COLLECTED, RESULT = "doc", "test-result"
ALERT = "order_id string, path string, known_at bigint, due_at bigint, resulted_at bigint"
ORDER = "order_id string, known struct<at: bigint, path: string>, resulted_at bigint"


def is_final(result: str) -> Column:
    """A result other than 'pending', whatever its case and padding."""
    return F.col(result).isNotNull() & (F.lower(strip_whitespace(result)) != "pending")


def order_times(sheets: DataFrame, rows: DataFrame, schema: RecordSchema) -> DataFrame:
    """For each order: its first arrival with a collection date (``known``) and with a result, in microseconds."""
    s = schema
    told = conform_sheets(sheets, rows, s).select(
        F.col(s.id_col).alias("order_id"), "path", F.unix_micros("arrived_at").alias("at"),
        F.col(s.column(COLLECTED)).isNotNull().alias("collected"), is_final(s.column(RESULT)).alias("resulted"),
    )
    return told.filter(F.col("order_id").isNotNull() & (F.col("collected") | F.col("resulted"))).groupBy("order_id").agg(
        F.min(F.when(F.col("collected"), F.struct("at", "path"))).alias("known"),
        F.min(F.when(F.col("resulted"), F.col("at"))).alias("resulted_at"),
    )


def overdue_at(orders: DataFrame, clock: int, hours: int) -> DataFrame:
    """The orders that had no result when they were due, as seen at ``clock`` (microseconds)."""
    state = orders.groupBy("order_id").agg(F.min("known").alias("known"), F.min("resulted_at").alias("resulted_at"))
    due = F.col("known.at") + F.lit(hours * 3_600_000_000)
    return state.filter(F.coalesce("resulted_at", F.lit(clock)) > due).select(
        "order_id", "known.path", F.col("known.at").alias("known_at"), due.alias("due_at"), "resulted_at"
    )


def watch_overdue_results(
    sheets: DataFrame, rows: DataFrame, schema: RecordSchema, out_dir: str, hours: int = 72, available_now: bool = True
) -> StreamingQuery:
    """Append alerts (``resulted_at`` null) and their withdrawals to ``alerts`` while sheets arrive.

    An order is due ``hours`` after the first sheet that dates its collection.
    The alert is raised as soon as any sheet arrives later than that.  A result in
    time, or before the collection is known, raises none.  Orders without an ID or
    a collection date are not watched.

    An alert stays in the log, so micro-batches must follow the order of arrival.
    Inside one batch any order will do: read a backlog of unordered files as one batch.
    """
    spark = sheets.sparkSession
    orders, clocks, alerts = (os.path.join(out_dir, name) for name in ("orders", "clock", "alerts"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        order_times(batch, rows, schema).write.mode("append").parquet(orders)
        batch.agg(F.max(F.unix_micros("arrived_at")).alias("at")).write.mode("append").parquet(clocks)
        clock = spark.read.schema("at bigint").parquet(clocks).agg(F.max("at")).first()[0]
        if batch_id == 0:
            spark.createDataFrame([], ALERT).write.mode("append").parquet(alerts)
        found = overdue_at(spark.read.schema(ORDER).parquet(orders), clock, hours)
        told = spark.read.schema(ALERT).parquet(alerts).select("order_id", F.col("resulted_at").alias("told"))
        new = found.join(told, (found["order_id"] == told["order_id"]) & found["resulted_at"].eqNullSafe(told["told"]), "left_anti")
        new.write.mode("append").parquet(alerts)

    writer = sheets.writeStream.foreachBatch(on_batch).option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def overdue_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per order that ever had an alert; ``resulted_at`` is null while it is open."""
    log = spark.read.schema(ALERT).parquet(os.path.join(out_dir, "alerts"))
    times = ("known_at", "due_at", "resulted_at")
    last = log.groupBy("order_id").agg(F.min_by("path", F.struct("known_at", "path")).alias("path"), *[F.min(t).alias(t) for t in times])
    return last.select("order_id", "path", *[F.timestamp_micros(t).alias(t) for t in times])
