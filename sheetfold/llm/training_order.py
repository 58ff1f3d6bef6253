"""Write token sequences to binary shards in the order in which training reads them.

Texts are tokenized and cut into sequences of a fixed length.  A keyed
Feistel permutation of 0 .. n-1 gives each sequence its slot in training order,
so the order looks random, needs no shuffle table, and can be computed again
from the key.  A shard holds a range of slots as records of a fixed size, so
slot s lies at a known place and a reader can resume anywhere.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.batches import byte_lengths, by_bytes
from sheetfold.llm.tokenizer import ChunkEncoder, encoder
from sheetfold.session import ship_package

ROUNDS = 6


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 .. n-1 sends each index.

    A balanced Feistel network permutes the numbers of an even count of bits;
    a result of n or more goes through it again until it falls below n.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.Generator(np.random.PCG64(key)).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)
    out = np.asarray(index).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def open_folder(path: str):
    """The file system of a folder, and the folder's path in it."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def read_slots(folder: str, first: int, count: int, length: int, per_shard: int) -> Iterator[np.ndarray]:
    """The sequences of ``count`` slots from ``first`` on, in training order."""
    store, path = open_folder(folder)
    size = 2 * length
    while count > 0:
        shard, at = divmod(first, per_shard)
        with store.open_input_file(f"{path}/{shard:08d}.bin") as f:
            n = min(count, per_shard - at, f.size() // size - at)
            if n <= 0:
                return
            f.seek(at * size)
            yield from np.frombuffer(f.read(n * size), "<u2").reshape(n, length)
        first, count = first + n, count - n


def cut_sequences(docs: DataFrame, tokenizer: str, text: str, length: int, end_id: int) -> DataFrame:
    """Sequences of ``length`` tokens: (part, idx, n_tokens, record), numbered within each task.

    Texts follow each other, each with ``end_id`` after it; the last sequence
    of a task is filled up with ``end_id``.  Records are compressed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyspark import TaskContext

        part, encode = TaskContext.get().partitionId(), encoder(ChunkEncoder, shared.value).encode
        pack, size, made = zstandard.ZstdCompressor(3).compress, 2 * length, 0
        end, rest = np.array([end_id], "<u2").tobytes(), b""

        def table(data: bytes, n_last: int = length) -> pa.RecordBatch:
            nonlocal made
            records = [pack(data[i : i + size]) for i in range(0, len(data), size)]
            idx = np.arange(made, made + len(records))
            made += len(records)
            n = np.full(len(records), length)
            n[-1] = n_last
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(records), part)), pa.array(idx), pa.array(n), pa.array(records, pa.binary())], ["part", "idx", "n_tokens", "record"])

        for whole in batches:
            for batch in by_bytes(whole, byte_lengths(whole.column(0))):
                ids = [rest]
                for body in batch.column(0).to_pylist():
                    wide = np.frombuffer(encode(body), "<u4") if body else np.zeros(0, "<u4")
                    if wide.max(initial=0) > 0xFFFF:
                        raise ValueError("token ids need more than 16 bits")
                    ids += (wide.astype("<u2").tobytes(), end)
                data = b"".join(ids)
                full = len(data) // size * size
                rest = data[full:]
                if full:
                    yield table(data[:full])
        if rest:
            yield table(rest + end * (length - len(rest) // 2), len(rest) // 2)

    return docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(run, "part bigint, idx bigint, n_tokens bigint, record binary")


def write_training_order(
    docs: DataFrame, tokenizer: str, folder: str, text: str = "text", length: int = 2048, key: int = 1, end_id: int = 2, per_shard: int = 4096
) -> DataFrame:
    """Write all texts as shards under ``folder``/shards; one row per sequence: slot, shard, position, n_tokens, crc32.

    Null and empty texts give just their ``end_id``; an empty table gives no
    shards.  Shard ``k`` is the file ``k`` (8 digits) ``.bin`` with the slots
    from ``k * per_shard`` on as little-endian unsigned 16-bit ids.  A shard
    is written under another name and then moved, so a task that runs twice
    leaves one whole file.  ``folder`` must be new and shared by all workers;
    the cut sequences are kept there too, so that a lost worker costs no
    second tokenization and can't change the order.
    """
    spark = docs.sparkSession
    ship_package(spark)
    staged = os.path.join(folder, "sequences")
    cut_sequences(docs, tokenizer, text, length, end_id).write.parquet(staged)
    cut = spark.read.parquet(staged)
    sizes = sorted(cut.groupBy("part").agg(F.count("*").alias("n")).collect())  # one row for each task
    firsts = np.cumsum([0, *(r.n for r in sizes)])
    n = int(firsts[-1])
    first_of = spark.sparkContext.broadcast(dict(zip((r.part for r in sizes), firsts.tolist())))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            start = np.fromiter(map(first_of.value.__getitem__, b.column(0).to_pylist()), np.int64, b.num_rows)
            slot = permute(start + b.column(1).to_numpy(), n, key)
            yield pa.RecordBatch.from_arrays([pa.array(slot // per_shard), pa.array(slot), b.column(2), b.column(3)], ["shard", "slot", "n_tokens", "record"])

    target = os.path.join(folder, "shards")

    def write(shard: pa.Table) -> pa.Table:
        import zlib

        import zstandard

        shard = shard.sort_by("slot")
        store, path = open_folder(target)
        store.create_dir(path)
        final = f"{path}/{shard['shard'][0].as_py():08d}.bin"
        own, unpack, sums = f"{final}.{uuid.uuid4().hex}", zstandard.ZstdDecompressor().decompress, []
        with store.open_output_stream(own) as out:
            for record in shard["record"]:
                data = unpack(record.as_py())
                sums.append(zlib.crc32(data))
                out.write(data)
        store.move(own, final)
        slot = shard["slot"].to_numpy()
        return pa.table({"slot": slot, "shard": shard["shard"], "position": (slot % per_shard) * 2 * length, "n_tokens": shard["n_tokens"], "crc32": pa.array(sums, pa.int64())})

    placed = cut.mapInArrow(place, "shard bigint, slot bigint, n_tokens bigint, record binary")
    written = os.path.join(folder, "slots")
    placed.groupBy("shard").applyInArrow(write, "slot bigint, shard bigint, position bigint, n_tokens bigint, crc32 bigint").write.parquet(written)
    return spark.read.parquet(written)
