"""The prefix trie of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns.  The trie is built by halving depths:
a sequence is cut at half its depth, the prefix up to the cut gets a name, and
the parts above and below the cut are cut in turn, all at the same time.  So
names for all depths need as many steps as the longest conversation can be
halved, and each step names half as many prefixes as the next.  Subtree totals go
the other way: small tries are finished first, and the totals of the lower ones
are grafted onto the prefixes that they hang from.

A name is the exclusive or of two 64-bit hashes for each turn and its place, so it
is summed in parts: neither a long conversation nor a common opening has to be in
one task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.llm.joins import join_groups
from sheetfold.operators.order import write_ranges
from sheetfold.session import ship_package

NAME = ["a", "b"]
NODE = ["depth", *NAME]
# Ids that are joined to one text at once, for the digest of a node's last members.
CHUNK = 1 << 16


def number_turns(turns: DataFrame, key: str, order: Sequence[str], work_dir: str, place: str = "place") -> DataFrame:
    """Number the rows of each conversation from 1 in ``order``; nulls come first.

    Rows are sorted in ranges, so a very long conversation spans several tasks.
    """
    ranged = write_ranges(turns, [key, *order], os.path.join(work_dir, "ranges"))
    counts = ranged.groupBy(key, "_range").count()
    earlier = F.sum("count").over(Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    # Only the first conversation of a range can have begun in an earlier one.
    begun = counts.select(key, "_range", earlier.alias("_before")).filter("_before > 0")
    within = F.row_number().over(Window.partitionBy(key, "_range").orderBy(*order))
    numbered = ranged.join(F.broadcast(begun), [key, "_range"], "left")
    return numbered.select(*turns.columns, (F.coalesce("_before", F.lit(0)) + within).alias(place))


def id_digests(ends: DataFrame) -> DataFrame:
    """(depth, a, b, ends_sha256): the SHA-256 of each node's ids in ascending order, joined by commas.

    ``ends`` has depth, a, b and id.  Ids are sorted in chunks of a bounded range
    each; then one task reads a node's chunks in order, holding one at a time.
    """
    chunk = F.floor(F.col("id") / CHUNK).alias("chunk")
    chunks = ends.groupBy(*NODE, chunk).agg(F.array_sort(F.collect_list("id")).alias("ids"))
    chunks = chunks.select(*NODE, "chunk", F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *this, ids in zip(*(batch.column(n).to_pylist() for n in (*NODE, "ids"))):
                if this != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = this, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(shape.names, d)) for d in done], shape)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(shape.names, (*node, state.hexdigest())))], shape)

    shape = pa.schema([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    dealt = chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk")
    return dealt.mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def conversation_trie(
    turns: DataFrame, work_dir: str, conversations: DataFrame | None = None, key: str = "conv_id", order: Sequence[str] = ("turn",),
    content: Sequence[str] = ("role", "text"),
) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    * ``conv_id``: the smallest conversation that begins so; with ``depth`` it
      identifies the node, and ``parent_conv_id`` with the depth before its parent.
    * ``n_convs``: how many conversations begin so; ``n_children``: in how many ways they go on.
    * ``n_leaves``: nodes without children in the node's subtree, itself included.
    * ``saved_tokens``: what a shared prefix saves in the subtree: for each node the bytes
      of its last text for every conversation but one.
    * ``ends_sha256``: a digest of the conversations that end here.

    ``turns`` has a row per turn; ``content`` names the columns that make turns equal,
    the last being the text, and nulls in them count as empty.  Turns of equal
    ``order`` are sorted by content.  Rows without a ``key``, a whole number, are left
    out.  ``conversations`` may list conversations, also those without turns, which
    only belong to the empty sequence.  Without conversations there is no node.
    ``work_dir`` is a new folder that all workers share.
    """
    spark = turns.sparkSession
    ship_package(spark)

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(work_dir, name))
        return spark.read.parquet(os.path.join(work_dir, name))

    parts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in content]
    told = F.md5(F.concat_ws(":", *[F.octet_length(p) for p in parts], *parts).cast("binary"))
    rows = turns.filter(F.col(f"`{key}`").isNotNull()).select(
        F.col(f"`{key}`").cast("long").alias("id"), *[F.col(f"`{c}`").alias(f"o{i}") for i, c in enumerate(order)],
        told.alias("told"), F.octet_length(parts[-1]).cast("long").alias("bytes"), *[p.alias(f"c{i}") for i, p in enumerate(parts[:-1])],
    )
    rest = [c for c in rows.columns if c not in ("id", "told", "bytes")]
    numbered = number_turns(rows, "id", [*rest, "told"], work_dir)
    hashes = [F.xxhash64(F.lit(i), "place", "told").alias(n) for i, n in enumerate(NAME)]
    placed = staged(numbered.select("id", F.col("place").cast("long").alias("place"), *hashes, "bytes"), "turns")
    ids = placed.select("id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col(f"`{key}`").cast("long")).filter(F.col(f"`{key}`").isNotNull()))
    longest = placed.agg(F.max("place")).first()[0] or 0
    halvings = longest.bit_length()

    # Names of prefixes, from the coarsest cuts to the finest.
    named = os.path.join(work_dir, "named")
    roots = ids.distinct().select("id", F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(n) for n in NAME], F.lit(0).cast("long").alias("bytes"))
    roots.write.parquet(os.path.join(named, "step=0"))
    for step, half in enumerate((1 << k for k in reversed(range(halvings))), 1):
        before = spark.read.parquet(named).select("id", F.col("depth").alias("cut"), *[F.col(n).alias(f"{n}0") for n in NAME])
        cut = F.col("place") - 1 - F.pmod(F.col("place") - 1, F.lit(half))
        below = placed.withColumn("cut", cut).filter(F.pmod("cut", F.lit(2 * half)) == 0).groupBy("id", "cut").agg(
            *[F.bit_xor(n).alias(n) for n in NAME], F.max(F.when(F.col("place") == F.col("cut") + half, F.col("bytes"))).alias("bytes")
        )
        reached = below.filter(F.col("bytes").isNotNull())  # shorter conversations end before the next cut
        reached.join(before, ["id", "cut"]).select(
            "id", (F.col("cut") + half).alias("depth"), *[F.col(n).bitwiseXOR(F.col(f"{n}0")).alias(n) for n in NAME], "bytes"
        ).write.parquet(os.path.join(named, f"step={step}"))
    prefixes = spark.read.parquet(named).drop("step")

    nodes = prefixes.groupBy(*NODE).agg(F.min("id").alias("id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"))
    above = prefixes.select("id", (F.col("depth") + 1).alias("depth"), *[F.col(n).alias(f"{n}0") for n in NAME])
    nodes = staged(nodes.join(above, ["id", "depth"], "left"), "nodes")
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *[F.col(f"{n}0").alias(n) for n in NAME]).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "families")

    # Totals of subtrees, from small tries to large ones.
    leaf = (F.col("n_children") == 0).cast("long")
    totals = nodes.select(*NODE, "id", leaf.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    for k in range(halvings):
        half = 1 << k
        lower = totals.filter(F.pmod("depth", F.lit(2 * half)) == half)
        path = lower.select("id", F.explode(F.sequence(F.col("depth") - half, F.col("depth") - 1)).alias("depth"), "n_leaves", "saved_tokens")
        grafts = path.join(prefixes, ["id", "depth"]).groupBy(*NODE).agg(*sums).withColumn("id", F.lit(None).cast("long"))
        totals = staged(totals.unionByName(grafts).groupBy(*NODE).agg(F.min("id").alias("id"), *sums), f"totals-{k}")

    last = placed.groupBy("id").agg(F.max("place").alias("depth"))
    last = roots.select("id").join(last, "id", "left").select("id", F.coalesce("depth", F.lit(0)).alias("depth"))
    digests = id_digests(prefixes.join(last, ["id", "depth"]).select(*NODE, "id"))
    full = nodes.join(totals.drop("id"), NODE).join(digests, NODE, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
    parents = nodes.filter("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), *[F.col(n).alias(f"{n}0") for n in NAME], F.col("id").alias("parent_conv_id"), F.col("n_children").alias("siblings")
    )
    below = join_groups(full.filter("depth > 0"), parents, ["depth", *[f"{n}0" for n in NAME]], "siblings", nodes.filter("depth > 0").count())
    told = full.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).unionByName(below.drop("siblings"))
    return told.select(
        F.col("id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
