"""Group near-duplicate texts by the Jaccard similarity of their word shingles.

Each text's shingle set gets a sketch of registers.  A register is the
smallest of exponentially distributed hashes of the set, truncated to a scale of
powers of a base.  Sketches of two sets merge by the larger register, and the
share of equal registers rises with the sets' similarity; so texts that agree in
a whole band of registers are candidates.  A likelihood estimate from all
registers drops most false candidates, and the full sets confirm each link.

Large groups never expand to all pairs:

* texts with equal sets form one class, and one text stands for it;
* in each bucket of a band, members are compared with one centre only;
* members whose groups still differ then are compared by their registers inside
  tasks, part by part, and the close ones by their full sets; only links leave them.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.batches import as_binary, byte_lengths, by_bytes, prepare, quoted
from sheetfold.llm.words import word_hashes
from sheetfold.operators.graph import connected_components

BAND = 6  # registers in a band: one byte each, so that a band and its number fit a long
BANDS = 48
BASE = 1.11
# Registers count steps of BASE below this value; all larger minima share register 0.
LARGEST = 23.0
# Ids of candidates are sent to every task up to this many (8 bytes each); more are joined.
BROADCAST_IDS = 2_000_000
# Members of a bucket that are compared with each other at once.
PART = 2048
# Text whose shingles a task holds at once; a longer single text is a batch of its own.
BATCH_BYTES = 2 << 20


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of runs of ``words`` words; a shorter text is one run."""
    split = text.lower().split() if text else []
    if not split:
        return np.zeros(0, np.uint64)
    hashes = word_hashes(split)
    n = min(words, len(hashes))
    runs = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - n + 1 + i]
    runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(runs ^ (runs >> np.uint64(32)))


@lru_cache
def _multipliers() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 32, (BAND * BANDS, 2), dtype=np.uint32) | np.array([1, 0], np.uint32)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per non-empty set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.cumsum(sizes) - sizes
    smallest, hashed = np.empty((BAND * BANDS, len(sets)), np.uint32), np.empty_like(values)
    for row, (a, b) in zip(smallest, _multipliers()):
        np.multiply(values, a, out=hashed)
        np.add(hashed, b, out=hashed)
        np.minimum.reduceat(hashed, starts, out=row)
    exponential = -np.log1p(-(smallest + 0.5) / 2.0**32)
    steps = np.floor(1 + (np.log(LARGEST) - np.log(exponential)) / np.log(BASE))
    return np.clip(steps, 0, 255).astype(np.uint8).T.copy()


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One long per band: its number, then its registers."""
    bands = np.zeros((len(registers), BANDS, 8), np.uint8)
    bands[:, :, :BAND] = registers.reshape(-1, BANDS, BAND)
    bands[:, :, 6] = np.arange(BANDS)
    return bands.view("<i8")[:, :, 0]


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of sets, given their registers and sizes.

    A register of one set is the larger with a probability that follows from
    the share of elements that only this set has.
    """
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    same = a.shape[1] - more - less
    u = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(u / (1 - u), (1 - u) / u)
    tried = most * np.linspace(0, 1, 65)

    def larger(share: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(share, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-9)

    p, q = larger(u - (1 - u) * tried), larger(1 - u - u * tried)
    likely = more * np.log(p) + less * np.log(q) + same * np.log(np.maximum(1 - p - q, 1e-9))
    return np.take_along_axis(tried, likely.argmax(1)[:, None], 1)[:, 0]


def sketch_texts(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """(id, n_shingles, a, b, registers): ``a`` and ``b`` are equal for equal sets only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, byte_lengths(whole.column(1)), BATCH_BYTES):
                sets = [shingle_set(t, words) for t in as_binary(batch.column(1)).to_pylist()]
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                full = np.flatnonzero(sizes)
                marks, registers = np.zeros((2, len(sets)), np.uint64), [None] * len(sets)
                if len(full):
                    made = [sets[i] for i in full]
                    starts, every = np.cumsum(sizes[full]) - sizes[full], np.concatenate(made)
                    marks[0, full] = np.add.reduceat(every, starts)
                    marks[1, full] = np.add.reduceat((every ^ (every >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9), starts)
                    for i, row in zip(full, sketches(made)):
                        registers[i] = row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes), *map(pa.array, marks.view(np.int64)), pa.array(registers, pa.binary())],
                    ["id", "n_shingles", "a", "b", "registers"],
                )

    wanted = docs.select(quoted([key])[0].cast("long").alias("id"), quoted([text])[0].alias("text"))
    return wanted.mapInArrow(run, "id long, n_shingles long, a long, b long, registers binary")


def in_bands(classes: DataFrame) -> DataFrame:
    """(band, id): a row for each band of each class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                registers = np.frombuffer(b"".join(b.column(1).to_pylist()), np.uint8).reshape(b.num_rows, -1)
                yield pa.RecordBatch.from_arrays([pa.array(band_keys(registers).ravel()), pa.array(np.repeat(b.column(0).to_numpy(), BANDS))], ["band", "id"])

    return classes.select("id", "registers").mapInArrow(run, "band long, id long")


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, threshold: int, staged, name: str) -> DataFrame:
    """The pairs (src, dst) whose sets are at least ``threshold`` percent similar."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Five standard deviations below the threshold: true links are not dropped here.
        share = threshold / 100
        least = share - 5 * np.sqrt(share * (1 - share) / (BAND * BANDS))
        for b in batches:
            if b.num_rows:
                one, two = (np.frombuffer(b"".join(b.column(i).to_pylist()), np.uint8).reshape(b.num_rows, -1) for i in (3, 5))
                near = estimate_similarity(one, two, b.column(2).to_numpy(), b.column(4).to_numpy()) >= least
                yield b.select(["src", "dst"]).filter(pa.array(near))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for whole in batches:
            for b in by_bytes(whole, byte_lengths(whole.column(2)) + byte_lengths(whole.column(3)), BATCH_BYTES):
                keep = []
                for src, one, two in zip(b.column(0).to_pylist(), *(as_binary(b.column(i)).to_pylist() for i in (2, 3))):
                    if src != last:
                        last, last_set = src, shingle_set(one, words)
                    other = shingle_set(two, words)
                    both = len(np.intersect1d(last_set, other, assume_unique=True))
                    keep.append(100 * both >= threshold * (len(last_set) + len(other) - both))
                yield b.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    def side(name: str, n: str, registers: str) -> DataFrame:
        return classes.select(F.col("id").alias(name), F.col("n_shingles").alias(n), F.col("registers").alias(registers))

    sized = pairs.join(side("src", "n_src", "r_src"), "src").join(side("dst", "n_dst", "r_dst"), "dst")
    fits = F.least("n_src", "n_dst") * 100 >= F.greatest("n_src", "n_dst") * threshold
    near = sized.filter(fits).select("src", "dst", "n_src", "r_src", "n_dst", "r_dst").mapInArrow(likely, "src long, dst long")
    near = staged(near, name)
    wanted = near.select(F.col("src").alias("id")).union(near.select("dst")).distinct()
    texts = docs.join(sent_if_small(wanted), "id", "left_semi")
    if texts.groupBy("id").count().filter("count > 1").limit(1).count():  # sorts whole texts, so only if ids repeat
        texts = texts.groupBy("id").agg(F.min("text").alias("text"))
    for end, name in (("src", "one"), ("dst", "two")):
        near = near.join(texts.select(F.col("id").alias(end), F.col("text").alias(name)), end)
    return near.select("src", "dst", "one", "two").mapInArrow(similar, "src long, dst long")


def near_duplicate_groups(
    docs: DataFrame, work_dir: str, key: str = "doc_id", text: str = "text", words: int = 5, threshold: int = 80
) -> DataFrame:
    """One row per text: id, n_shingles, component_id and kept.

    Two texts are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``threshold`` percent or more; ``component_id`` is
    the smallest id that links lead to, and ``kept`` marks the text with that
    id.  Words are separated by white space; A-Z count as a-z.  A text of fewer
    words is one shingle; one without words, or null, has none and is linked
    with nothing.  Rows that repeat an id repeat its result.  Rows with a null
    id are linked with nothing: their component is null, and they are kept.
    ``work_dir`` is a new folder that all workers share.
    """
    spark = docs.sparkSession
    prepare(spark)

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(work_dir, name))
        return spark.read.parquet(os.path.join(work_dir, name))

    sketched = staged(sketch_texts(docs, key, text, words), "sketches")
    full = sketched.filter((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    classes = staged(
        full.groupBy("a", "b").agg(F.min("id").alias("id"), F.min("n_shingles").alias("n_shingles"), F.min("registers").alias("registers")), "classes"
    )
    bands = in_bands(classes)
    centres = bands.groupBy("band").agg(F.min("id").alias("src"), F.max("id").alias("last")).filter("src < last").select("band", "src")
    members = staged(bands.join(centres, "band").select("band", "src", F.col("id").alias("dst")), "members")
    texts = docs.select(quoted([key])[0].cast("long").alias("id"), quoted([text])[0].alias("text"))
    links = staged(confirmed(members.filter("src < dst").select("src", "dst").distinct(), classes, texts, words, threshold, staged, "likely"), "links")
    groups = components(links, os.path.join(work_dir, "first"))
    # Members of one bucket that are still apart may be linked with each other, not with the centre.
    grouped = members.select("band", F.col("dst").alias("id")).join(groups, "id", "left").select("band", "id", F.coalesce("group", "id").alias("group"))
    apart = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n")).filter("low < high")
    open_ = grouped.join(apart.select("band", "n"), "band").join(classes.select("id", "n_shingles", "registers"), "id")
    close = staged(linked_but_apart(open_, threshold, exact=False), "close")
    ids = sent_if_small(close.select("id").distinct())
    sets = shingle_sets(texts.join(ids, "id", "left_semi"), words)
    more = staged(linked_but_apart(close.join(open_, ["band", "id"]).join(sets, "id"), threshold, exact=True), "more_links")
    if more.limit(1).count():
        groups = components(links.unionByName(more), os.path.join(work_dir, "second"))
    named = classes.select("a", "b", "id").join(groups, "id", "left").select("a", "b", F.coalesce("group", "id").alias("group"))
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("id"))
    found = sketched.select("id", "n_shingles", "a", "b").join(named, ["a", "b"], "left")
    found = found.select("id", "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """(id, shingles): a text's shingle set as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in by_bytes(whole, byte_lengths(whole.column(1)), BATCH_BYTES):
                sets = [shingle_set(t, words).tobytes() for t in as_binary(b.column(1)).to_pylist()]
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    made = docs.select("id", "text").mapInArrow(run, "id long, shingles binary")
    return made.groupBy("id").agg(F.min("shingles").alias("shingles"))


def linked_but_apart(members: DataFrame, threshold: int, exact: bool) -> DataFrame:
    """Compare members of one bucket that are in different groups, inside tasks.

    ``members`` has band, id, group, n_shingles, registers and the bucket's
    size ``n``.  A bucket is cut into parts of about PART members, and each task
    compares one pair of parts at a time.  By registers alone, the result is
    the members that are close to another one: (band, id).  If ``exact``,
    ``members`` has the sets too, and the result is the links: (src, dst).
    """
    cut = members.withColumn("parts", F.ceil(F.col("n") / PART).cast("int"))
    cut = cut.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    dealt = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "part", "band", "id", "group", "n_shingles", "registers",
        *(["shingles"] if exact else []),
    ).repartition("cell").sortWithinPartitions("cell")
    share = threshold / 100
    # Five standard deviations below the threshold: true links are not dropped here.
    least = BAND * BANDS * (share - 5 * np.sqrt(share * (1 - share) / (BAND * BANDS)))
    names = ["src", "dst"] if exact else ["band", "id"]

    def pairs_of(rows: pa.Table) -> Iterator[tuple[int, int]]:
        ids, group, size, part = (rows[n].to_numpy() for n in ("id", "group", "n_shingles", "part"))
        registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint8).reshape(len(ids), -1)
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()] if exact else []
        within, near = part.min() == part.max(), np.zeros(len(ids), bool)
        for i in range(len(ids) - 1):
            after = slice(i + 1, None)
            fits = (group[after] != group[i]) & (100 * np.minimum(size[after], size[i]) >= threshold * np.maximum(size[after], size[i]))
            at = i + 1 + np.flatnonzero(fits if within else fits & (part[after] != part[i]))
            at = at[(registers[at] == registers[i]).sum(1) >= least]
            if not len(at):
                continue
            near[i] = near[at] = True
            if exact:
                every = np.concatenate([sets[j] for j in at])
                shared = sets[i][np.minimum(np.searchsorted(sets[i], every), size[i] - 1)] == every
                both = np.add.reduceat(shared.astype(np.int64), np.cumsum(size[at]) - size[at])
                yield from ((min(ids[i], j), max(ids[i], j)) for j in ids[at[100 * both >= threshold * (size[at] + size[i] - both)]])
        if not exact:
            yield from zip(rows["band"].to_numpy()[near], ids[near])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                new = pa.Table.from_batches([batch])
                held = new if held is None else pa.concat_tables([held, new])
            if held is None or not held.num_rows:
                continue
            cell = held["cell"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
            if batch is not None:
                edges.pop()  # the last cell may go on in the next batch
            found = [p for a, b in itertools.pairwise(edges) for p in pairs_of(held.slice(a, b - a))]
            held = held.slice(edges[-1])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    return dealt.mapInArrow(compare, ", ".join(f"{n} long" for n in names)).distinct()


def sent_if_small(ids: DataFrame) -> DataFrame:
    """Ids to join with: sent to every task if they are few, else left to a shuffled join."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def without_near_duplicates(docs: DataFrame, work_dir: str, key: str = "doc_id", text: str = "text", words: int = 5, threshold: int = 80) -> DataFrame:
    """The texts without those that are linked to a text with a smaller id.

    Of rows that repeat an id, one stays.  Texts without words, and rows with
    a null id, stay.  ``near_duplicate_groups`` says what is linked.
    """
    found = near_duplicate_groups(docs, work_dir, key, text, words, threshold)
    found.write.parquet(os.path.join(work_dir, "found"))
    found = docs.sparkSession.read.parquet(os.path.join(work_dir, "found"))
    gone = sent_if_small(found.filter(~F.col("kept")).select(F.col("id").alias(key)))
    again = sent_if_small(found.filter("id is not null").groupBy(F.col("id").alias(key)).count().filter("count > 1").select(key))
    left = docs.join(gone, key, "left_anti")
    repeated = left.join(again, key, "left_semi").dropDuplicates([key])
    return left.join(again, key, "left_anti").unionByName(repeated).select(*quoted(docs.columns))


def components(links: DataFrame, work_dir: str) -> DataFrame:
    """(id, group) for every linked id."""
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    return connected_components(nodes, links, work_dir).select(F.col("node").alias("id"), F.col("component").alias("group"))
