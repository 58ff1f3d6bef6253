"""Whiten embeddings whose vectors repeat: components without correlation, each of variance 1.

Vectors hold whole numbers, such as embeddings on a grid, so sums and distances
are exact.  Identical vectors are grouped first; everything after works on each
distinct vector once, weighted by its copies or by one.  The covariance is
summed in tasks from centred vectors, one matrix for each task and sum, so large
offsets cost no precision.  The matrix is small (its side is the vectors'
length), so its eigenvectors are found in one place.  Every distinct vector is
whitened once, and the results are joined back to the rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetfold.llm.joins import join_groups
from sheetfold.session import ship_package

WHOLE = T.DecimalType(38, 0)
EXACT = 1 << 62  # whole numbers up to here are computed as 64-bit numbers, larger ones as Python's
ROWS = 4096


def on_grid(vector: str, scale: int = 1024, shift: int = 0):
    """The entries of a vector as whole numbers: floor(scale * entry) + shift.

    Null for vectors that are null, or hold an entry that is null, not finite
    or too large for a 64-bit number.
    """
    entries = F.col(f"`{vector}`").cast("array<double>")
    fits = F.forall(entries, lambda c: F.coalesce(F.abs(c) * scale < float(EXACT), F.lit(False)) & ~F.isnan(c))
    return F.when(fits, F.transform(entries, lambda c: F.floor(c * scale) + shift))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def centred(x: np.ndarray, n: int, sums: Sequence[int]) -> np.ndarray:
    """n * x - sums, exactly."""
    small = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums)) < EXACT
    kind = np.int64 if small else object
    return x.astype(kind) * n - np.array(sums, kind)


def squares(moved: np.ndarray) -> list[int]:
    """The exact sum of squares of each row."""
    most = max(int(moved.max(initial=0)), -int(moved.min(initial=0)))
    exact = moved if most * most * moved.shape[1] < EXACT else moved.astype(object)
    return [int(v) for v in (exact * exact).sum(1)]


def second_moments(rows: DataFrame, column: str, weight: str, size: int, move=lambda x: x) -> np.ndarray:
    """The weighted sum of the outer products of vectors, after ``move``; one matrix leaves each task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                x = move(matrix(part.column(0), size))
                total += (x * part.column(1).to_numpy()[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    summed = rows.select(column, weight).mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    result = np.zeros(size * size)
    for cell, value in summed.collect():  # size * size numbers
        result[cell] = value
    return result.reshape(size, size)


def whiten_vectors(
    vectors: DataFrame, work_dir: str, vector: str = "vector", keep: Sequence[str] | None = None, components: int = 8, count_copies: bool = True,
) -> DataFrame:
    """One row per vector: ``doc`` (the kept columns), n, deviation, whitened, explained and identity_error.

    ``vector`` is an array of whole numbers.  The fit weighs each distinct
    vector by its copies, or by one if ``count_copies`` is false; ``n`` is the
    sum of weights.  ``deviation`` is the exact sum of squares of n * x less the
    fit's sums.  ``whitened`` has the first ``components`` components by falling
    variance, all if there are fewer; ``explained`` has their shares of the
    whole variance.  ``identity_error`` says how far the components' covariance
    is from the identity.  A component without variance is null in ``whitened``.

    Rows without a vector, or with a null in it, are left out, as are vectors
    of another length than most have (the longer, if two are equally common) and
    vectors without entries.  No vectors give no rows.  ``work_dir`` is a new
    folder that all workers share.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    keep = list(vectors.columns if keep is None else keep)
    rows = vectors.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col(f"`{vector}`").cast("array<bigint>").alias("x"))
    rows = rows.filter((F.size("x") > 0) & ~F.exists("x", lambda e: e.isNull()))

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(work_dir, name))
        return spark.read.parquet(os.path.join(work_dir, name))

    groups = staged(rows.groupBy("x").agg(F.count("*").alias("copies")), "groups")
    lengths = groups.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("copies"))
    common = lengths.orderBy(F.desc("copies"), F.desc("size")).first()
    fields = [
        T.StructField("deviation", WHOLE), T.StructField("whitened", T.ArrayType(T.DoubleType())),
    ]
    if common is None:
        empty = T.StructType([
            T.StructField("doc", rows.schema["doc"].dataType, False), T.StructField("n", T.LongType()), *fields,
            T.StructField("explained", T.ArrayType(T.DoubleType())), T.StructField("identity_error", T.DoubleType()),
        ])
        return spark.createDataFrame([], empty)
    size, total = common
    groups = groups.filter(F.size("x") == size).withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, [0] * size
        for batch in batches:
            x, w = matrix(batch.column(0), size), batch.column(1).to_numpy()
            n += int(w.sum())
            exact = np.int64 if int(w.sum()) * int(np.abs(x).max(initial=0)) < EXACT else object
            sums = [a + int(b) for a, b in zip(sums, w.astype(exact) @ x.astype(exact))]
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, size), pa.int32()), pa.array([n, *sums], pa.decimal128(38))], ["at", "total"])

    added = groups.select("x", "weight").mapInArrow(add, T.StructType([T.StructField("at", T.IntegerType()), T.StructField("total", WHOLE)]))
    n, *sums = [int(r[1]) for r in sorted(added.groupBy("at").agg(F.sum("total")).collect())]  # one number for each dimension
    covariance = second_moments(groups, "x", "weight", size, lambda x: centred(x, n, sums).astype(float) / n) / n
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(axes.shape[1])])
    flat = variances <= max(covariance.trace(), 0) * size * np.finfo(float).eps
    axes = axes / np.sqrt(np.where(flat, 1, variances))

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                moved = centred(matrix(part.column(0), size), n, sums)
                made = pa.array((moved.astype(float) / n @ axes).ravel(), mask=np.tile(flat, len(moved)))
                ends = pa.array(np.arange(len(moved) + 1, dtype=np.int32) * len(flat))
                found = pa.array(squares(moved), pa.decimal128(38)), pa.ListArray.from_arrays(ends, made)
                yield pa.RecordBatch.from_arrays([*part.columns, *found], [*part.schema.names, *(f.name for f in fields)])

    distinct = groups.select("x", "copies", "weight")
    distinct = staged(distinct.mapInArrow(whiten, T.StructType([*distinct.schema.fields, *fields])), "whitened")
    full = distinct.select(F.filter("whitened", lambda v: v.isNotNull()).alias("z"), "weight")
    kept = int((~flat).sum())
    # Projections of centred vectors are centred.
    error = np.abs(second_moments(full, "z", "weight", kept) / n - np.eye(kept)).max() if kept else 0.0
    share = variances / covariance.trace() if kept else np.zeros(len(variances))
    back = join_groups(rows, distinct.drop("weight"), ["x"], "copies", total)
    return back.select(
        "doc", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, np.where(flat, 0, share).tolist())).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
