"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Vectors are split in two halves, each with its own centroids, so k centroids a
half make k * k cells.  A query visits cells in the order of their summed
distance (here: falling summed inner product with the two centroids), taken
from a heap, until the cells visited hold enough vectors.  Their vectors are then
ranked by the exact inner product.

Cells are dealt out in groups of bounded size, and a cell that is larger than
a group is split, so one crowded cell is searched by many tasks.  Queries go
only to the groups that they visit, and stream past the group's vectors.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.session import ship_package

RESULT = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, distinct vectors per cell, and the groups that hold each cell."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray
    group: np.ndarray  # of each cell, the first of its groups
    parts: np.ndarray  # into how many groups a cell is split


def usable(vector: Column, size: int) -> Column:
    """True for vectors of ``size`` finite numbers that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Plain k-means, from rows chosen with a fixed seed."""
    distinct = np.unique(points, axis=0)
    k = min(k, len(distinct))
    centres = distinct[np.random.default_rng(5).choice(len(distinct), k, replace=False)]
    for _ in range(rounds):
        nearest = assign(points, centres)
        n = np.bincount(nearest, minlength=k)
        sums = np.stack([np.bincount(nearest, points[:, d], k) for d in range(points.shape[1])], 1)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - 0.5 * (centres**2).sum(1)).argmax(1)


def cells_of(points: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    half = first.shape[1]
    return assign(points[:, :half], first) * len(second) + assign(points[:, half:], second)


def visited_cells(query: np.ndarray, index: MultiIndex, wanted: int) -> list[int]:
    """Non-empty cells by falling summed inner product, until they hold ``wanted`` vectors."""
    half, k = index.first.shape[1], len(index.second)
    a, b = index.first @ query[:half], index.second @ query[half:]
    rows, columns = np.argsort(-a, kind="stable").tolist(), np.argsort(-b, kind="stable").tolist()
    a, b, sizes = a.tolist(), b.tolist(), index.sizes
    # next_column[i]: how far row i has been followed; a cell enters the heap after its neighbours above and before it.
    next_column = [0] * len(rows)
    heap, found, held = [(-(a[rows[0]] + b[columns[0]]), 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = rows[i] * k + columns[j]
        if sizes[cell]:
            found.append(cell)
            held += int(sizes[cell])
        next_column[i] = j + 1
        if j + 1 < len(columns) and (i == 0 or next_column[i - 1] > j + 1):
            heapq.heappush(heap, (-(a[rows[i]] + b[columns[j + 1]]), i, j + 1))
        if i + 1 < len(rows) and next_column[i + 1] == j:
            heapq.heappush(heap, (-(a[rows[i + 1]] + b[columns[j]]), i + 1, j))
    return found


def nearest(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, rough: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best of ``vectors`` but the query's own; ties go to smaller ids.

    ``rough`` holds inner products from a matrix product, whose last digits
    depend on a vector's place; those near the top are computed again in one
    fixed order, so that equal vectors get equal scores.
    """
    at = np.flatnonzero(ids != own)
    if len(at) > count:
        least = np.partition(rough[at], len(at) - count)[len(at) - count]
        at = at[rough[at] >= least - 1e-9 * max(1.0, abs(least))]
    exact = (vectors[at] * query).sum(1)
    order = np.lexsort((ids[at], -exact))[:count]
    return ids[at[order]], exact[order]


def build_index(vectors: DataFrame, size: int, k: int, sample: int, group_rows: int) -> MultiIndex:
    """Fit centroids on about ``sample`` rows at most, and count every row's cell."""
    spark = vectors.sparkSession
    n = vectors.count()
    share = min(1.0, sample / max(n, 1))
    picked = vectors.filter(F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1 << 20)) < int(share * (1 << 20)))
    points = np.array([r.vector for r in picked.select("vector").limit(2 * sample).collect()], np.float64).reshape(-1, size)
    if not len(points):
        points = np.array([r.vector for r in vectors.select("vector").limit(sample).collect()], np.float64).reshape(-1, size)
    first, second = centroids(points[:, : size // 2], k), centroids(points[:, size // 2 :], k)
    counted = with_cells(vectors, first, second, size).groupBy("cell").agg(
        F.count("*").alias("n"), F.approx_count_distinct(F.xxhash64("vector")).alias("distinct")
    ).collect()  # one row for each of at most k * k cells
    sizes, rows = np.zeros((2, len(first) * len(second)), np.int64)
    for r in counted:
        sizes[r.cell], rows[r.cell] = r.distinct, r.n
    parts = np.maximum(1, -(-rows // group_rows))
    group, at, held = np.zeros(len(rows), np.int64), 0, 0
    for cell, (count, split) in enumerate(zip(rows.tolist(), parts.tolist())):
        if held and held + count > group_rows:
            at, held = at + 1, 0
        group[cell] = at
        held += count
        if split > 1:
            at, held = at + split, 0
    return MultiIndex(first, second, sizes, group, parts)


def with_cells(vectors: DataFrame, first: np.ndarray, second: np.ndarray, size: int) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast((first, second))  # k centroids each

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                cell = cells_of(as_matrix(b.column(1), size), *shared.value)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(cell)], ["vec_id", "vector", "cell"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "vec_id long, vector array<double>, cell long")


def search_neighbours(
    table: DataFrame, queries: Column, vec_id: str = "vec_id", vector: str = "embedding", count: int = 20,
    share: float = 0.5, least: int = 2000, k: int = 64, sample: int = 20_000, group_rows: int = 5_000,
) -> DataFrame:
    """For each query row its ``count`` nearest other rows: query_id, rank, vec_id, score.

    ``queries`` is a condition on the table's columns.  A query visits cells
    until they hold ``share`` of all distinct vectors, and ``least`` at
    least.  Vectors without cluster structure need a large share for a high
    recall; clustered ones need far less.  Vectors that are null, all zero, of
    another length than most, or hold null or non-finite numbers take no part.
    Of rows that share an id, the smallest vector counts.  Ties go to the
    smaller id.  Centroids are fitted on about ``sample`` rows; all rows are
    indexed.
    """
    spark = table.sparkSession
    ship_package(spark)
    lengths = table.filter(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = lengths["size"]
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks"))
    rows = rows.filter(usable(F.col("vector"), size) & F.col("vec_id").isNotNull())
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    index = build_index(rows, size, k, sample, group_rows)
    wanted = max(least, int(share * index.sizes.sum()))
    shared = spark.sparkContext.broadcast(index)  # k * k cells

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector in its group, and each query in every group that it visits."""
        ix = shared.value
        for b in batches:
            if not b.num_rows:
                continue
            points, ids = as_matrix(b.column(1), size), b.column(0).to_numpy()
            cells = cells_of(points, ix.first, ix.second)
            group = ix.group[cells] + ids % ix.parts[cells]
            none = pa.nulls(b.num_rows, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(group), b.column(0), b.column(1), pa.array(cells), none], ["group", "vec_id", "vector", "cell", "visits"])
            for i in np.flatnonzero(b.column(2).to_numpy(zero_copy_only=False).astype(bool)):
                visits = np.array(visited_cells(points[i], ix, wanted), np.int32)
                places = np.concatenate([ix.group[visits[ix.parts[visits] == 1]], *(ix.group[c] + np.arange(ix.parts[c]) for c in visits[ix.parts[visits] > 1])])
                groups = np.unique(places)
                # A group's cells are consecutive, so each group gets only its own visits.
                by_group = [visits[(ix.group[visits] <= g) & (g < ix.group[visits] + ix.parts[visits])] for g in groups]
                n = len(groups)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(groups), pa.array(np.full(n, ids[i])), pa.array([points[i]] * n, pa.list_(pa.float64())), pa.array(np.full(n, -1)), pa.array(by_group, pa.list_(pa.int32()))],
                    ["group", "vec_id", "vector", "cell", "visits"],
                )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by group, its vectors before its queries."""
        group, held = None, []
        for b in batches:
            edges = [0, *(np.flatnonzero(np.diff(b.column(0).to_numpy())) + 1), b.num_rows]
            for start, stop in itertools.pairwise(edges):
                part = b.slice(start, stop - start)
                if not part.num_rows:
                    continue
                if part.column(0)[0].as_py() != group:
                    group, held, ready = part.column(0)[0].as_py(), [], None
                asks = part.column(4).is_valid().to_numpy(zero_copy_only=False)
                points, ids, cells = as_matrix(part.column(2), size), part.column(1).to_numpy(), part.column(3).to_numpy()
                if not asks.all():
                    held.append((ids[~asks], points[~asks], cells[~asks]))
                    ready = None
                if asks.any() and held:
                    ready = ready or tuple(np.concatenate(x) for x in zip(*held))
                    vec_ids, vectors, cell = ready
                    found = []
                    for q in np.array_split(np.flatnonzero(asks), 1 + asks.sum() // 256):
                        for i, rough in zip(q, points[q] @ vectors.T):
                            at = np.flatnonzero(np.isin(cell, part.column(4)[int(i)].values.to_numpy()))
                            best, score = nearest(points[i], ids[i], vec_ids[at], vectors[at], rough[at], count)
                            found.append((np.full(len(best), ids[i]), best, score))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    dealt = rows.mapInArrow(entries, "group long, vec_id long, vector array<double>, cell long, visits array<int>")
    groups = int((index.group + index.parts).max())
    dealt = dealt.repartition(groups, "group").sortWithinPartitions("group", F.col("visits").isNotNull())
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = dealt.mapInArrow(search, RESULT)
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
