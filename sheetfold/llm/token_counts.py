"""Count tokens per section of a text, from one encoding of the whole text.

Encoding sections one by one would give other tokens at their edges and cost
more.  Here the whole text is encoded once with character offsets, and its
tokens are joined to the sections' character intervals.

A token that crosses a boundary belongs to the section that holds its first
character; so each token counts once, and the sections' counts add up to the
text's.  Tokens outside all sections count for none of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetfold.llm.batches import by_bytes, byte_lengths, quoted
from sheetfold.llm.tokenizer import OffsetEncoder, encoder
from sheetfold.session import ship_package

SECTION = T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])
COUNTED = T.StructType([*SECTION.fields, T.StructField("n_tokens", T.LongType()), T.StructField("n_crossing", T.LongType())])


def line_sections(text: str) -> np.ndarray:
    """Where the lines of a text start and stop, with the line breaks that end them."""
    breaks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 10) + 1
    edges = np.unique(np.concatenate(([0], breaks, [len(text)])))
    return np.column_stack([edges[:-1], edges[1:]])


def count_in_sections(offsets: np.ndarray, sections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them reach beyond it.

    Sections may have gaps and come in any order, but don't overlap.
    """
    order = np.argsort(sections[:, 0], kind="stable")
    starts, stops = sections[order].T
    at = np.searchsorted(starts, offsets[:, 0], "right") - 1
    inside = at >= 0
    inside[inside] &= offsets[inside, 0] < stops[at[inside]]
    at, ends = at[inside], offsets[inside, 1]
    found = np.zeros((2, len(sections)), np.int64)
    found[0, order] = np.bincount(at, minlength=len(sections))
    found[1, order] = np.bincount(at[ends > stops[at]], minlength=len(sections))
    return found[0], found[1]


def count_tokens(
    docs: DataFrame, tokenizer: str, text: str = "text", sections: str | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """One row per text: ``doc``, n_tokens, n_outside and ``sections`` with their counts.

    ``sections`` names a column of intervals (array of start and stop, in
    characters) that don't overlap; by default a text's lines are its
    sections.  A null text has no tokens and null sections; an empty text or a
    null list has none.  ``tokenizer`` is the tokenizer's definition.
    """
    spark = docs.sparkSession
    ship_package(spark)
    keep = list(docs.columns if keep is None else keep)
    shared = spark.sparkContext.broadcast(tokenizer)  # a few MB
    by_line = sections is None
    schema = T.StructType([
        T.StructField("doc", docs.select(*quoted(keep)).schema, False), T.StructField("n_tokens", T.LongType()), T.StructField("n_outside", T.LongType()),
        T.StructField("sections", T.ArrayType(COUNTED)),
    ])

    def run(batches):
        encode = encoder(OffsetEncoder, shared.value)
        kind = pa.list_(pa.struct([(f.name, pa.int64()) for f in COUNTED.fields]))
        for whole in batches:
            for batch in by_bytes(whole, byte_lengths(whole.column(1))):
                totals, outside, ends, parts, missing = [], [], [0], [], []
                for body, given in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                    offsets = encode.offsets(body or "")
                    spans = line_sections(body or "") if by_line else np.array([(s["start"], s["stop"]) for s in given or []], np.int64).reshape(-1, 2)
                    n, crossing = count_in_sections(offsets, spans)
                    totals.append(len(offsets))
                    outside.append(len(offsets) - int(n.sum()))
                    parts.append(np.column_stack([spans, n, crossing]) if body is not None else np.zeros((0, 4), np.int64))
                    ends.append(ends[-1] + len(parts[-1]))
                    missing.append(body is None)
                rows = pa.StructArray.from_arrays([pa.array(c) for c in np.vstack(parts).T.copy()], [f.name for f in COUNTED.fields])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows, mask=pa.array(missing)).cast(kind)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals), pa.array(outside), lists], schema.names)

    given = F.lit(None).cast(T.ArrayType(SECTION)) if by_line else F.col(f"`{sections}`").cast(T.ArrayType(SECTION))
    wanted = docs.select(F.struct(*quoted(keep)).alias("doc"), F.col(f"`{text}`").alias("text"), given.alias("given"))
    return wanted.mapInArrow(run, schema)
