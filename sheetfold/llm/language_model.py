"""Train an n-gram language model on a corpus, and score texts with it, in one run.

The model is as large as the corpus makes it, so no task holds all of it.
Texts are taken in blocks.  Each block sends every distinct word and n-gram
once to the shard that owns it, with its counts; each shard builds its
part of the model (``ngram_trie``) and answers all blocks; and each block
scores its texts from the answers.  Frequent words cost no more than rare ones,
and a context's successors are dealt over several shards.

The probability of a word interpolates what followed the words before it with
its probability after one word less: p(w | h) = (1 - a) c(h, w) / c(h) + a p(w | h'),
where h' is h without its first word, and p(w) = (c(w) + 1) / (N + V + 1) in the
end.  The weight a falls with c(h), so a context counts for more the more often it
was seen.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetfold.llm.batches import as_binary, by_bytes, byte_lengths, quoted
from sheetfold.llm.ngram_trie import NgramTrie, counts_of, most_counts
from sheetfold.llm.training_order import open_folder
from sheetfold.llm.words import word_hashes
from sheetfold.session import ship_package

# Stands for the end of a text, and before a text's first word; no word contains white space.
END = b"\n"
SPREAD = 64  # shards over which a context's successors are dealt, at most

# The weight of the probability by a shorter context, after a context seen c times: WEIGHT * c ** FALL.
WEIGHT, FALL = 0.95, -0.08


def pack(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones, and so on: small numbers compress well so."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpack(data: pa.Buffer, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


class Block:
    """The words and n-grams of some texts, in an order that depends on them alone.

    An n-gram is a pair of a context, which is a 48-bit hash of n - 1 words, and the word after it.
    """

    def __init__(self, texts: Sequence[bytes | None], learns: np.ndarray, shards: int, order: int):
        hashes, sizes = [], np.empty(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = text.lower().split() if text else []
            words.append(END)
            sizes[i] = len(words)
            hashes.append(word_hashes(words))
        tokens = np.concatenate(hashes)
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.words, word = np.unique(tokens, return_inverse=True)
        self.word = word.astype(np.int32)
        learned = np.repeat(learns, sizes)
        self.word_counts = np.bincount(self.word[learned], minlength=len(self.words))
        self.place = (np.arange(len(tokens)) - np.repeat(self.starts, sizes)).astype(np.int32)
        # The word before a text's first one is the end of another text.
        context, known, owner = np.roll(tokens, 1), self.words >> np.uint64(16), np.roll(self.word, 1)
        contexts, pairs, counts, self.grams = [], [], [], []
        for n in range(2, order + 1):
            if n > 2:
                context = (context ^ (context >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + np.roll(tokens, n - 1)
                known, owner = np.unique(context >> np.uint64(16), return_inverse=True)
            first, held = sum(map(len, contexts)), sum(map(len, pairs))
            keys = ((owner.astype(np.uint64) + np.uint64(first)) << np.uint64(32)) | (tokens & np.uint64(0xFFFFFFFF))
            found, gram = np.unique(keys, return_inverse=True)
            whole = learned & (self.place >= n - 2)  # others reach into the text before
            contexts.append(known)
            pairs.append(found)
            counts.append(np.bincount(gram[whole], minlength=len(found)))
            self.grams.append((gram + held).astype(np.int32))
        self.contexts, self.pairs, self.pair_counts = map(np.concatenate, (contexts, pairs, counts))
        n = np.uint64(shards)
        owner = self.contexts[(self.pairs >> np.uint64(32)).astype(np.int64)]
        self.by_shard = [
            self.deal((s % n).astype(np.int32), shards)
            for s in (self.words, owner // np.uint64(7) + (self.pairs & np.uint64(0xFFFFFFFF)) % np.uint64(SPREAD))
        ]

    @staticmethod
    def deal(shard: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the order of their shards, and where each shard's begin."""
        order = np.argsort(shard, kind="stable").astype(np.int32)
        return order, np.concatenate(([0], np.cumsum(np.bincount(shard, minlength=shards))))

    def asks(self, shard: int) -> tuple[np.ndarray, ...]:
        """Places of the shard's words and pairs, and its contexts with their numbers of pairs."""
        words, pairs = (order[starts[shard] : starts[shard + 1]] for order, starts in self.by_shard)
        owner = (self.pairs[pairs] >> np.uint64(32)).astype(np.int64)  # in rising order, as pairs are
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        contexts, degrees = owner[first], np.diff(first, append=len(owner))
        return words, pairs, contexts, degrees

    def scores(self, answers: dict[int, tuple[bytes, bytes]], n_tokens: int, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: known tokens, the log10 probability by words alone, and that of the model."""
        counts, codes = np.zeros(len(self.words)), np.zeros(len(self.pairs), np.uint8)
        for shard, (word_counts, found) in answers.items():
            words, pairs, _, _ = self.asks(shard)
            counts[words] = np.frombuffer(word_counts, np.int64)
            codes[pairs] = np.frombuffer(found, np.uint8)
        alone = (counts + 1) / (n_tokens + n_words + 1)
        joint, seen, context = alone[self.word], counts, np.roll(self.word, 1)
        for n, gram in enumerate(self.grams, 2):
            total = np.maximum(seen, 1)
            shorter = np.where(seen > 0, WEIGHT * total**FALL, 1.0)
            followed = (1 - shorter) / total
            code = codes[gram]
            joint = counts_of(code) * followed[context] + shorter[context] * joint
            # The next context is this n-gram one word earlier, if the text has it.
            seen, context = most_counts(), np.roll(code, 1)
            context[self.place < n - 1] = 0
        return (
            np.add.reduceat((counts > 0)[self.word].astype(np.int64), self.starts),
            np.add.reduceat(np.log10(alone)[self.word], self.starts), np.add.reduceat(np.log10(joint), self.starts),
        )


def blocks_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[str, pa.Table, list, np.ndarray]]:
    """Blocks of about ``size`` bytes of text, each with a name that its texts determine."""
    import xxhash

    def block(held: list[pa.RecordBatch]):
        table = pa.Table.from_batches(held)
        texts = [t for b in held for t in as_binary(b.column(1)).to_pylist()]
        learns = table.column(2).to_numpy().astype(bool)
        name = xxhash.xxh3_128(learns.tobytes())
        for t in texts:
            name.update(b"\0" if t is None else b"\1" + len(t).to_bytes(8, "little") + t)
        return name.hexdigest(), table, texts, learns

    held, total = [], 0
    for whole in batches:
        for batch in by_bytes(whole, byte_lengths(whole.column(1))):
            held.append(batch)
            total += int(byte_lengths(batch.column(1)).sum())
            if total >= size:
                yield block(held)
                held, total = [], 0
    if held:
        yield block(held)


def score_texts(
    docs: DataFrame, learn: Column, folder: str, text: str = "text", keep: Sequence[str] | None = None, block_bytes: int = 6 << 20,
    order: int = 3, shard_bytes: int = 24 << 20,
) -> DataFrame:
    """One row per text: ``doc``, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the rows where ``learn`` is true.  Tokens are a text's
    words, split at white space with A-Z as a-z, and one end; a null or empty
    text is just the end.  A word's probability depends on the ``order`` - 1
    words before it, at least one.  ``base_score`` uses p(w) alone.  If no row is
    learned from, every word is unknown.  ``docs`` is read twice and must give
    the same rows in the same partitions each time, as tables in files do;
    if not, the run fails.  ``folder`` is a new folder that all workers share;
    the model stays there as one file for each shard.
    """
    spark = docs.sparkSession
    ship_package(spark)
    keep = list(docs.columns if keep is None else keep)
    rows = docs.select(F.struct(*quoted(keep)).alias("doc"), F.col(f"`{text}`").alias("text"), F.coalesce(learn, F.lit(False)).cast("int").alias("learn"))
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
    shards = 6 + size * (order - 1) // shard_bytes

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, texts, learns in blocks_of(batches, block_bytes):
            block = Block(texts, learns, shards, order)
            for shard in range(shards):
                words, pairs, contexts, degrees = block.asks(shard)
                sent = (
                    block.words[words], block.word_counts[words].astype(np.uint32), np.diff(block.contexts[contexts], prepend=np.uint64(0)), degrees.astype(np.uint32),
                    (block.pairs[pairs] & np.uint64(0xFFFFFFFF)).astype(np.uint32), block.pair_counts[pairs].astype(np.uint32),
                )
                yield pa.record_batch([pa.array([shard]), pa.array([name]), *(pa.array([pack(x)], pa.binary()) for x in sent)], asked.names)

    binary = ["words", "word_counts", "contexts", "degrees", "successors", "pair_counts"]
    asked = T.StructType([T.StructField("shard", T.LongType()), T.StructField("block", T.StringType()), *[T.StructField(n, T.BinaryType()) for n in binary]])
    model = os.path.join(folder, "model")

    def answer(group: pa.Table) -> pa.Table:
        shard, kinds = group["shard"][0].as_py(), (np.uint64, np.uint32, np.uint64, np.uint32, np.uint32, np.uint32)
        columns = [[unpack(x.as_buffer(), k) for x in group[n]] for n, k in zip(binary, kinds)]
        columns[2] = [np.cumsum(steps, dtype=np.uint64) for steps in columns[2]]
        words, counts, contexts, degrees, successors, pair_counts = map(np.concatenate, columns)
        built = NgramTrie.build(words, counts, np.repeat(contexts, degrees), successors, pair_counts)
        store, path = open_folder(model)
        store.create_dir(path)
        own = f"{path}/{shard:06d}.{uuid.uuid4().hex}"
        built.save(store, own)
        store.move(own, f"{path}/{shard:06d}.arrow")
        trie = NgramTrie.open(store, f"{path}/{shard:06d}.arrow").unpacked()
        out = [], []
        for words, _, contexts, degrees, successors, _ in zip(*columns):
            out[0].append(trie.word_counts(words).tobytes())
            out[1].append(trie.pair_codes(contexts, degrees, successors).tobytes())
        n = group.num_rows
        totals = pa.array([int(trie.counts.sum())] * n), pa.array([len(trie.counts)] * n)
        return pa.table([group["block"], group["shard"], *totals, *(pa.array(c, pa.binary()) for c in out)], ["block", "shard", "n_tokens", "n_words", "counts", "codes"])

    shape = "block string, shard long, n_tokens long, n_words long, counts binary, codes binary"
    staged = os.path.join(folder, "answers")
    rows.mapInArrow(ask, asked).groupBy("shard").applyInArrow(answer, shape).write.parquet(staged)
    answers = spark.read.parquet(staged)
    totals = answers.groupBy("shard").agg(F.max("n_tokens").alias("t"), F.max("n_words").alias("w")).agg(F.sum("t"), F.sum("w")).first()
    n_tokens, n_words = totals[0] or 0, totals[1] or 0
    by_block = os.path.join(folder, "blocks")

    def collect(group: pa.Table) -> pa.Table:
        store, path = open_folder(by_block)
        store.create_dir(path)
        name = group["block"][0].as_py()
        own = f"{path}/{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(own) as out, pa.ipc.new_file(out, group.schema) as f:
            f.write_table(group)
        store.move(own, f"{path}/{name}")
        return pa.table({"block": [name]})

    # Equal blocks ask and get the same; one answer from each shard is enough.
    answers.select("block", "shard", "counts", "codes").groupBy("block").applyInArrow(collect, "block string").count()
    numbers = [("n_tokens", T.LongType()), ("n_known", T.LongType()), ("train_tokens", T.LongType()), ("base_score", T.DoubleType()), ("score", T.DoubleType())]
    schema = T.StructType([T.StructField("doc", docs.select(*quoted(keep)).schema, False), *[T.StructField(n, t) for n, t in numbers]])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(by_block)
        for name, table, texts, learns in blocks_of(batches, block_bytes):
            block = Block(texts, learns, shards, order)
            with store.open_input_file(f"{path}/{name}") as f:
                got = pa.ipc.open_file(f).read_all()
            answers = {s: x for s, *x in zip(got["shard"].to_pylist(), *(got[n].to_pylist() for n in ("counts", "codes")))}
            known, base, full = block.scores(answers, n_tokens, n_words)
            made = pa.table([table.column(0), pa.array(block.sizes), pa.array(known), pa.array(np.full(len(texts), n_tokens)), pa.array(base), pa.array(full)], schema.names)
            yield from made.combine_chunks().to_batches()

    return rows.mapInArrow(score, schema)
