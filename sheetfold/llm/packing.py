"""Pack tokenized examples into training sequences under several limits at once.

A sequence has room for tokens, for segments (pieces of examples) and for
loss-bearing tokens, which instruction data has fewer of: a prompt bears no
loss.  Examples are vectors of these demands.  The next example for a
sequence is the one that fits and whose demands point most nearly where room is
left, by dot product.  When none fits, an example is cut to fill the sequence.

Each task packs its own rows from a bounded pool, so nothing is shuffled; only
the last sequences of a task can be shorter, and they are cut to powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetfold.llm.batches import by_bytes, byte_lengths, prepare, quoted
from sheetfold.llm.tokenizer import ChunkEncoder, encoder


@dataclass(frozen=True)
class Limits:
    tokens: int = 4096
    segments: int = 1024
    loss_tokens: int = 4096


@dataclass
class Piece:
    example: object
    start: int
    length: int
    sequence: int = 0
    offset: int = 0


class Packer:
    """Packs examples as they come; ``pool`` examples wait at most."""

    def __init__(self, limits: Limits, pool: int = 1024):
        self.limits, self.pool = limits, pool
        self.examples: list[object] = []
        # Per waiting example: tokens packed, tokens in all, and where its loss starts.
        self.state = np.zeros((0, 3), np.int64)
        self.sequences = 0

    def add(self, examples: Sequence[object], totals: Sequence[int], prompts: Sequence[int]) -> Iterator[list[Piece]]:
        self.examples += examples
        new = np.column_stack([np.zeros(len(examples), np.int64), np.asarray(totals, np.int64), np.asarray(prompts, np.int64)])
        self.state = np.vstack([self.state, new])
        while len(self.examples) > self.pool:
            yield from self.fill()

    def finish(self) -> Iterator[list[Piece]]:
        while self.examples:
            yield from self.fill()

    def fill(self) -> Iterator[list[Piece]]:
        """One sequence, or a few short ones if the limits or the examples end it early."""
        at, total, prompt = self.state.T  # views: packing moves ``at``
        most = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        room, pieces = most.copy(), []
        while room[0] >= 1 and room[1] >= 1:
            tokens = total - at
            loss = total - np.maximum(at, prompt)
            fits = (tokens > 0) & (tokens <= room[0]) & (loss <= room[2])
            if not pieces and (tokens >= most[0]).any():
                fits[:] = False  # start with a long example, which fills the sequence
            if fits.any():
                toward = room / most**2
                i = int(np.where(fits, tokens * toward[0] + toward[1] + loss * toward[2], -1).argmax())
                take = int(tokens[i])
            else:
                free = np.maximum(prompt - at, 0)
                can = np.minimum(np.minimum(tokens, room[0]), free + room[2])
                i = int(can.argmax()) if len(can) else 0
                take = int(can[i]) if len(can) else 0
                if take < 1:
                    break
            pieces.append(Piece(self.examples[i], int(at[i]), take))
            room -= (take, 1, max(0, at[i] + take - max(at[i], prompt[i])))
            at[i] += take
        left = at < total
        if not left.all():
            self.examples = [e for e, more in zip(self.examples, left) if more]
            self.state = self.state[left]
        yield from self.numbered(pieces)

    def numbered(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        """Sequences of the full length, or else of powers of two, which need no padding."""
        rest = sum(p.length for p in pieces)
        while rest:
            size = self.limits.tokens if rest == self.limits.tokens else 1 << (rest.bit_length() - 1)
            done, offset = [], 0
            while offset < size:
                p = pieces.pop(0)
                n = min(p.length, size - offset)
                done.append(Piece(p.example, p.start, n, self.sequences, offset))
                offset += n
                if n < p.length:
                    pieces.insert(0, Piece(p.example, p.start + n, p.length - n))
            self.sequences += 1
            rest -= size
            yield done


def pack_texts(
    docs: DataFrame, tokenizer: str, text: str = "text", prompt: str | None = None, keep: Sequence[str] | None = None,
    end_id: int = 2, limits: Limits = Limits(),
) -> DataFrame:
    """One row per piece: ``doc``, start, length, doc_tokens, loss_tokens, sequence_id, offset and ``ids``.

    An example is the tokens of ``prompt`` (a column; none by default), those
    of ``text`` and ``end_id``.  ``ids`` holds the piece's tokens as
    little-endian unsigned 32-bit numbers; ``start`` counts the example's tokens
    before it.  A null or empty text is just ``end_id``.  Every token is in one
    piece, and repeated rows are examples of their own.  ``tokenizer`` is the
    tokenizer's definition.  A sequence id names the task in its upper bits.
    """
    spark = docs.sparkSession
    prepare(spark)
    keep = list(docs.columns if keep is None else keep)
    shared = spark.sparkContext.broadcast(tokenizer)  # a few MB
    numbers = ["start", "length", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
    schema = T.StructType([
        T.StructField("doc", docs.select(*quoted(keep)).schema, False), *[T.StructField(n, T.LongType()) for n in numbers], T.StructField("ids", T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        base = TaskContext.get().partitionId() << 40
        encode, packer, kind = encoder(ChunkEncoder, shared.value).encode, Packer(limits), None
        end = np.array([end_id], "<u4").tobytes()

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            made, size = [], 0
            for sequence in sequences:
                made += sequence
                size += sum(p.length for p in sequence)
                if size > 1 << 20:
                    yield table(made)
                    made, size = [], 0
            if made:
                yield table(made)

        def table(made: list[Piece]) -> pa.RecordBatch:
            columns = [[], [], [], [], [], [], []]
            for p in made:
                _, ids, prompt_tokens = p.example
                stop, total = p.start + p.length, len(ids) // 4
                loss = max(0, stop - max(p.start, prompt_tokens))
                for column, value in zip(columns, (p.start, p.length, total, loss, base + p.sequence, p.offset, ids[4 * p.start : 4 * stop])):
                    column.append(value)
            docs_of = pa.array([p.example[0] for p in made], kind)
            return pa.RecordBatch.from_arrays([docs_of, *map(pa.array, columns[:6]), pa.array(columns[6], pa.binary())], schema.names)

        for whole in batches:
            kind = whole.schema.field(0).type
            for batch in by_bytes(whole, byte_lengths(whole.column(1)) + byte_lengths(whole.column(2))):
                examples, prompts = [], []
                for doc, body, before in zip(*(c.to_pylist() for c in batch.columns)):
                    head = encode(before) if before else b""
                    examples.append((doc, head + (encode(body) if body else b"") + end, len(head) // 4))
                    prompts.append(len(head) // 4)
                yield from rows(packer.add(examples, [len(e[1]) // 4 for e in examples], prompts))
        yield from rows(packer.finish())

    before = F.col(f"`{prompt}`") if prompt else F.lit(None).cast("string")
    wanted = docs.select(F.struct(*quoted(keep)).alias("doc"), F.col(f"`{text}`").alias("text"), before.alias("prompt"))
    return wanted.mapInArrow(run, schema)
