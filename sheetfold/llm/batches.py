"""Run a function over the texts of a table, batch by batch, inside Spark tasks.

The rows keep their own columns in one struct named ``doc``, so results never
clash with a column that the table already has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetfold.llm.memory import release
from sheetfold.session import ship_package

# Texts handled at once in a task; a longer single text is a batch of its own.
BATCH_BYTES = 2 << 20
# Spark sends as many bytes to a Python worker at once; its own limit is meant for short rows.
SENT_BYTES = "2m"
SENT_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare(spark: SparkSession) -> None:
    """Let workers import this package, and bound what they get at once where the session sets no bound.

    Several large batches of long texts, in Spark and in Python, can take more memory than all else.
    """
    ship_package(spark)
    if SENT_LIMIT not in spark.conf.getAll:
        spark.conf.set(SENT_LIMIT, SENT_BYTES)


def quoted(names: Sequence[str]) -> list[Column]:
    """Columns by their exact names, which may hold dots or backticks."""
    return [F.col("`" + n.replace("`", "``") + "`") for n in names]


def as_binary(column: pa.Array) -> pa.Array:
    """The column's UTF-8 bytes, without copying them."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())


def by_bytes(batch: pa.RecordBatch, lengths: np.ndarray, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batch that hold about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    part = np.cumsum(lengths) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def byte_lengths(column: pa.Array) -> np.ndarray:
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def map_texts(
    df: DataFrame,
    text: str,
    keep: Sequence[str] | None,
    make: Callable[[], Callable[[list], dict[str, pa.Array]]],
    fields: Sequence[T.StructField],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """One output row per input row: ``doc`` (the kept columns) and ``fields``.

    ``make`` runs once per task and returns the function that turns a list of
    texts (bytes, or None) into columns.  ``keep`` lists the columns to carry;
    None carries them all.  ``batch_bytes`` of text are handled at once.
    """
    prepare(df.sparkSession)
    keep = list(df.columns if keep is None else keep)
    schema = T.StructType([T.StructField("doc", df.select(*quoted(keep)).schema, False), *fields])
    names = [f.name for f in fields]
    at = keep.index(text) if text in keep else None  # a text that is kept anyway is sent once

    def texts_of(batch: pa.RecordBatch) -> pa.Array:
        return batch.column(1) if at is None else batch.column(0).field(at)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        apply = make()
        for whole in batches:
            for batch in by_bytes(whole, byte_lengths(texts_of(whole)), batch_bytes):
                doc = batch.column(0)
                made = apply(as_binary(texts_of(batch)).to_pylist())
                yield pa.RecordBatch.from_arrays([doc, *(made[n] for n in names)], ["doc", *names])

    carried = F.struct(*quoted(keep)) if keep else F.struct(F.lit(0).alias("_"))
    sent = [carried.alias("doc"), *([quoted([text])[0].alias("text")] if at is None else [])]
    return df.select(*sent).mapInArrow(run, schema)
