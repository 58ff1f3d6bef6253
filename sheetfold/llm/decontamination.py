"""Find passages of a benchmark inside training texts.

Each item of the benchmark is cut into windows of consecutive words.  The
texts of each shard that a task holds are indexed (``fm_index``); backward
search finds all windows, and their occurrences merge into spans of words.

A window can only occur where every word is a word of the benchmark, so runs
of other words need no place in the index.  This leaves out nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetfold.llm.batches import map_texts
from sheetfold.llm.fm_index import FMIndex

# A-Z become a-z, other ASCII but digits becomes a space, all else is part of a word.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
# Text indexed at once; its words and their index take several times as much.
BATCH_BYTES = 2 << 20
SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())])


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class Windows:
    """The distinct windows of a block of benchmark items, as arrays of word numbers."""

    def __init__(self, items: Sequence[tuple[object, bytes | None]], size: int):
        self.words: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - size + 1) if ids else 0):
                owners.setdefault(tuple(ids[i : i + size]), set()).add(item)
        self.owners = [sorted(x for x in o if x is not None) for o in owners.values()]
        self.lengths = np.fromiter(map(len, owners), np.int64, len(owners))
        self.shortest = int(self.lengths.min(initial=size))
        self.ids = np.zeros((len(owners), size), np.int64)
        for row, window in zip(self.ids, owners):
            row[: len(window)] = window


def find_windows(texts: list, windows: Windows) -> tuple[np.ndarray, list[np.ndarray], list[set[str]]]:
    """Per text: the number of words, a flag for each hit word, and the items found."""
    words = [words_of(t) for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1)  # a separator follows each text
    text = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
    for row, end in zip(words, ends):
        text[end - 1 - len(row) : end - 1] = np.fromiter(map(windows.words.get, row, repeat(0)), np.int64, len(row))
    hit, items = np.zeros(len(text) + 1, np.int64), [set() for _ in texts]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], text > 0, [0]))))
    starts, stops = edges[::2], edges[1::2]
    long = stops - starts >= windows.shortest
    starts, runs = starts[long], (stops - starts)[long]
    if len(starts) and len(windows.lengths):
        places = np.concatenate(([0], np.cumsum(runs + 1)))
        origin = np.repeat(starts - places[:-1], runs + 1) + np.arange(places[-1])
        kept = text[np.minimum(origin, len(text) - 1)]
        kept[places[1:] - 1] = 0
        index = FMIndex(kept, len(windows.words))
        low, high = index.search(windows.ids, windows.lengths)
        counts = high - low
        which = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
        at = origin[index.locate(rows)]
        np.add.at(hit, at, 1)
        np.add.at(hit, at + windows.lengths[which], -1)
        for doc, window in zip(np.searchsorted(ends, at, "right").tolist(), which.tolist()):
            items[doc].update(windows.owners[window])
    covered = np.cumsum(hit)[:-1] > 0
    return sizes, [covered[e - 1 - s : e - 1] for e, s in zip(ends, sizes)], items


def to_spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])))).tolist()
    return [{"start": a, "length": b - a} for a, b in zip(edges[::2], edges[1::2])]


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    keep: Sequence[str] | None = None, window: int = 13, block_bytes: int = 1 << 20,
) -> DataFrame:
    """One row per text: ``doc``, n_words, ``spans`` of hit words and the ``items`` found.

    An item of fewer than ``window`` words is one window.  Texts and items
    that are null or have no words neither hit nor are hit; repeated items
    count once; an item without an id marks words but is not listed.  ``items``
    are ids as strings, sorted.  The benchmark goes to the tasks in blocks of
    about ``block_bytes`` of text: one pass over the texts for each block.
    """
    spark = docs.sparkSession
    keep = list(docs.columns if keep is None else keep)
    query = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("binary").alias("text"))
    total = query.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    fields = [
        T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(SPAN)), T.StructField("items", T.ArrayType(T.StringType())),
    ]
    found = None
    for block in range(blocks):
        part = query.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else query
        shared = spark.sparkContext.broadcast(Windows([(r.item, r.text) for r in part.collect()], window))  # one block

        def make(shared=shared):
            def find(texts: list) -> dict[str, pa.Array]:
                sizes, hits, items = find_windows(texts, shared.value)
                kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
                return {
                    "n_words": pa.array(sizes, pa.int64()),
                    "spans": pa.array([to_spans(h) if h.any() else [] for h in hits], kind),
                    "items": pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                }

            return find

        if found is None:
            carried = keep if blocks == 1 else list(dict.fromkeys([*keep, text]))
            found = map_texts(docs, text, carried, make, fields, BATCH_BYTES)
        else:
            before = found.select("*", F.col("doc")[text].alias("text"))
            after = map_texts(before, "text", ["doc", "spans", "items"], make, fields, BATCH_BYTES)
            found = after.select(
                "doc.doc", "n_words", merged_spans(F.concat("doc.spans", "spans")).alias("spans"),
                F.array_sort(F.array_union("doc.items", "items")).alias("items"),
            )
    return found.select(F.struct(*[F.col("doc")[c] for c in keep]).alias("doc"), "n_words", "spans", "items")


def merged_spans(spans):
    """Spans in order, with overlapping and touching ones joined."""

    def add(done, span):
        joins = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["start"] + F.try_element_at(done, F.lit(-1))["length"] >= span["start"])
        last = F.try_element_at(done, F.lit(-1))
        end = F.greatest(last["start"] + last["length"], span["start"] + span["length"])
        longer = F.struct(last["start"].alias("start"), (end - last["start"]).alias("length"))
        return F.when(joins, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:bigint,length:bigint>>"), add)


def hit_words(spans):
    """The number of words that spans cover."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, s: total + s["length"])


def is_contaminated(n_hit, n_words, times: int = 20):
    """True for texts with hits in at least one word of ``times``."""
    return (n_hit > 0) & (n_hit * times >= n_words)
