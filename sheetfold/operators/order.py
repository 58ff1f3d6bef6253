"""Report order and a distributed, deterministic rank.

The report is sorted by first name, then last name, then order ID, by code
point (Spark's binary string order).  The order ID makes the order total, so
every row has a fixed rank.

A rank over the whole report must not funnel all rows through one task, so
it is computed in ranges: the rows are range-partitioned on the sort key and
written, each with its range number; a count per range (one row per range)
gives each range its offset, and a row's rank is that offset plus its
``row_number`` inside the range.  Writing first pins the ranges, so the
counts and the ranks are computed over the same rows.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.sources.config import RecordSchema


def report_order(schema: RecordSchema) -> list[str]:
    return [schema.first_col, schema.last_col, schema.id_col]


def sort_report(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """The report in its total order."""
    return df.orderBy(*report_order(schema))


def write_ranges(df: DataFrame, order: Sequence[str], path: str, n_ranges: int | None = None) -> DataFrame:
    """Write ``df`` range-partitioned and sorted on ``order``, each row tagged with its range.

    Returns the written table read back.
    """
    spark = df.sparkSession
    n = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
    )
    ranged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def rank_ranges(ranged: DataFrame, order: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Global 1-based rank over a table written by ``write_ranges``."""
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: a tiny ordered window gives each range its offset.
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(rank_col, (F.col("_offset") + within).cast("bigint"))
        .drop("_range", "_offset")
    )


def ranked_report(df: DataFrame, schema: RecordSchema, work_dir: str) -> DataFrame:
    """The report with its rank, computed in ranges under ``work_dir``."""
    order = report_order(schema)
    ranged = write_ranges(df, order, os.path.join(work_dir, "sorted_report"))
    ranked = rank_ranges(ranged, order)
    return ranked.select("rank", *schema.names)
