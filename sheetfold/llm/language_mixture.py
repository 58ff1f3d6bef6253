"""Language identification of texts that may mix languages.

A model holds, per language, smoothed log probabilities of byte trigrams
inside lower-cased words.  A text is a mixture: each word comes from one
language, with unknown proportions, which expectation-maximisation estimates.
A text's set of languages starts with the likeliest single one and grows only
while the gain in log likelihood exceeds a penalty that rises with the log of
the text's length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetfold.llm.batches import as_binary, byte_lengths, by_bytes, map_texts, prepare, quoted

UNDETERMINED = "und"
BATCH_BYTES = 1 << 20  # a word takes some hundred bytes while shares are estimated
SLOTS = 1 << 16
CHANCE = -np.log(SLOTS)  # the log probability of a trigram if all were equally likely
HASHES = 1 << 48  # so fine that a share of even a huge language's rows is not rounded to none
# ASCII letters stay, other ASCII becomes a space, and bytes of longer characters stay.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
# Punctuation, signs and digits beyond ASCII that would otherwise count as letters.
SIGNS = dict.fromkeys([*range(0x80, 0xAA), *range(0xAB, 0xB5), *range(0xB6, 0xBA), *range(0xBB, 0xC0), 0xD7, 0xF7, *range(0x2000, 0x2070)], " ")


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_probs: np.ndarray  # SLOTS x languages


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters."""
    if not text:
        return []
    if not text.isascii():
        text = text.decode("utf-8", "replace").lower().translate(SIGNS).encode()
        return text.translate(LETTERS).split()
    return text.lower().translate(LETTERS).split()


def has_letters(text: bytes | None) -> bool:
    return bool(text) and any(map(str.isalpha, text.decode("utf-8", "replace")))


def trigram_slots(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The trigram slots of words, with a space on both sides, and where each word starts."""
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    codes = (data[:-2] * np.uint32(0x1F35) + data[1:-1]) * np.uint32(0x9E3B) + data[2:]
    slots = ((codes * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    # The trigram that starts at a word's last letter spans two words; it belongs to neither.
    inside = np.ones(len(slots) + 1, bool)
    inside[(starts + lengths - 1)] = False
    inside = inside[:-1]
    return np.where(inside, slots, -1), starts


def rows_of_each(sizes: Sequence[int], max_rows: int) -> float:
    """The most rows that each language may give, if smaller ones give all and the sum is to be ``max_rows``."""
    left = max_rows
    for i, n in enumerate(sorted(sizes)):
        most = left / (len(sizes) - i)
        if n > most:
            return most
        left -= n
    return float(max(sizes, default=0))


def fit_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
    max_rows: int = 40_000, max_languages: int = 400,
) -> LanguageModel:
    """Learn trigram probabilities from at most about ``max_rows`` labelled rows.

    Each language gives all its rows, or about as many as any other one, so
    that rare languages are learned in tables of every size.  Rows are chosen by
    a hash of ``key``, so the same rows are chosen each time.  Rows without
    text or language are left out.  The counts are summed per language inside
    Spark; more than ``max_languages`` languages are refused, since the model's
    table goes to every task.
    """
    spark = labelled.sparkSession
    prepare(spark)
    rows = labelled.select(*[c.alias(n) for c, n in zip(quoted([key, text, lang]), ("key", "text", "lang"))]).filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().limit(max_languages + 1).collect()}
    if len(sizes) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    most = rows_of_each(list(sizes.values()), max_rows)
    large = [F.lit(x) for name, n in sizes.items() if n > most for x in (name, int(HASHES * most / n))]
    below = F.coalesce(F.create_map(*large)[F.col("lang")], F.lit(HASHES)) if large else F.lit(HASHES)
    chosen = rows.filter(F.pmod(F.xxhash64(F.col("key").cast("string"), F.lit(11)), F.lit(HASHES)) < below)

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for whole in batches:
            for batch in by_bytes(whole, byte_lengths(whole.column(1))):
                by_lang: dict[str, list[bytes]] = {}
                for name, body in zip(batch.column(0).to_pylist(), as_binary(batch.column(1)).to_pylist()):
                    by_lang.setdefault(name, []).extend(words_of(body))
                for name, words in by_lang.items():
                    if words:
                        slots = trigram_slots(words)[0]
                        sums[name] = sums.get(name, 0) + np.bincount(slots[slots >= 0], minlength=SLOTS)
        for name, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(total[at])], ["lang", "slot", "n"])

    counted = chosen.select("lang", "text").mapInArrow(count, "lang string, slot bigint, n bigint")
    table = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.collect_list("slot").alias("slots"), F.collect_list("n").alias("counts")
    ).collect()  # at most SLOTS pairs for each language
    table.sort(key=lambda r: r.lang)
    counts = np.zeros((SLOTS, len(table)))
    for i, row in enumerate(table):
        counts[row.slots, i] = row.counts
    smoothed = counts + 0.5
    return LanguageModel(tuple(r.lang for r in table), np.log(smoothed / smoothed.sum(0)).astype(np.float32))


def mixture_shares(
    logs: np.ndarray, times: np.ndarray, starts: np.ndarray, sizes: np.ndarray, allowed: np.ndarray, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many texts at once: shares per text, and each text's log likelihood.

    ``logs`` has a row for each distinct word of a text, and ``times`` says how
    often it occurs there.  ``starts`` and ``sizes`` say which rows a text has,
    and ``allowed`` which languages it may use.
    """
    total = np.add.reduceat(times, starts)[:, None]
    top = logs.max(1, keepdims=True)
    likely = np.exp(logs - top)
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(rounds):
        joint = likely * np.repeat(shares, sizes, 0)
        joint *= times[:, None] / np.maximum(joint.sum(1, keepdims=True), 1e-30)
        shares = np.add.reduceat(joint, starts) / total
    mixed = (likely * np.repeat(shares, sizes, 0)).sum(1)
    return shares, np.add.reduceat((np.log(np.maximum(mixed, 1e-30)) + top[:, 0]) * times, starts)


class LanguageMixer:
    """Estimates language shares of texts with one model; remembers the words it has scored."""

    def __init__(self, model: LanguageModel, penalty: float, rounds: int = 8, remembered: int = 100_000):
        self.model, self.penalty, self.rounds, self.remembered = model, penalty, rounds, remembered
        self.table = np.vstack([model.log_probs, np.zeros((1, len(model.languages)), np.float32)])
        self.ids: dict[bytes, int] = {}
        self.scores, self.lengths = np.empty((0, len(model.languages)), np.float32), np.empty(0, np.int64)

    def word_ids(self, words: list[bytes]) -> np.ndarray:
        """Numbers of words; ``scores`` and ``lengths`` have a row for each."""
        if len(self.ids) > self.remembered:
            self.ids, self.scores, self.lengths = {}, self.scores[:0], self.lengths[:0]
        ids = self.ids
        new = [w for w in dict.fromkeys(words) if w not in ids]
        if new:
            slots, starts = trigram_slots(new)
            ids.update(zip(new, range(len(ids), len(ids) + len(new))))
            self.scores = np.vstack([self.scores, np.add.reduceat(self.table[slots], starts)])
            self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, new), np.int64, len(new))])
        return np.fromiter(map(ids.__getitem__, words), np.int64, len(words))

    def __call__(self, texts: list) -> dict[str, pa.Array]:
        names, n = self.model.languages, len(texts)
        words = [words_of(t) for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, n)
        full = np.flatnonzero(sizes)
        full = full[[has_letters(texts[i]) for i in full]] if len(full) else full
        shares = np.zeros((n, len(names)))
        sure, known_letters = np.zeros((2, n))
        if len(full) and names:
            shares[full], sure[full], known_letters[full] = self.select([w for i in full for w in words[i]], sizes[full])
        best = shares.argmax(1) if names else np.zeros(n, int)
        known = shares.any(1)
        listed = [
            [(names[j], float(row[j])) for j in np.argsort(-row, kind="stable") if row[j] > 0] if ok else []
            for row, ok in zip(shares, known)
        ]
        kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
        return {
            "lang_pred": pa.array([names[b] if ok else UNDETERMINED for b, ok in zip(best, known)], pa.string()),
            "share": pa.array(shares.max(1) if names else np.zeros(n), pa.float64()),
            "score": pa.array(np.clip(sure * (shares.max(1) if names else 0), 0, 1), pa.float64()),
            "familiar": pa.array(known_letters, pa.float64()),
            "languages": pa.array([[{"lang": a, "share": b} for a, b in x] for x in listed], kind),
        }

    def select(self, words: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: shares of its language set, the probability of its best single language among all, and its familiar share."""
        owner = np.repeat(np.arange(len(sizes)), sizes) << 32
        pairs, times = np.unique(owner | self.word_ids(words), return_counts=True)
        word, n_words = pairs & 0xFFFFFFFF, sizes
        logs, letters = self.scores[word], self.lengths[word] * times
        sizes = np.bincount(pairs >> 32, minlength=len(n_words))  # distinct words from here on
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        likely = logs.max(1) > self.lengths[word] * CHANCE
        familiar = np.add.reduceat(letters * likely, starts) / np.add.reduceat(letters, starts)
        alone = np.add.reduceat(logs.astype(np.float64) * times[:, None], starts)
        n, k = alone.shape
        first = alone.argmax(1)
        sure = 1 / np.exp(alone - alone.max(1, keepdims=True)).sum(1)
        chosen = np.zeros((n, k))
        chosen[np.arange(n), first] = 1
        shares, reached = chosen.copy(), alone.max(1)
        if k == 1:
            return shares, sure, familiar
        order = np.argsort(-mixture_shares(logs, times, starts, sizes, np.ones((n, k)), self.rounds)[0], 1, kind="stable")
        open_, step = np.arange(n), 0
        while len(open_) and step < k:
            tried = chosen[open_].copy()
            tried[np.arange(len(open_)), order[open_, step]] = 1
            grows = tried.sum(1) > chosen[open_].sum(1)
            now, tried = open_[grows], tried[grows]
            step += 1
            stopped = np.zeros(n, bool)
            if len(now):
                rows = np.repeat(starts[now] - np.concatenate(([0], np.cumsum(sizes[now])[:-1])), sizes[now]) + np.arange(sizes[now].sum())
                at = np.concatenate(([0], np.cumsum(sizes[now])[:-1]))
                found, value = mixture_shares(logs[rows], times[rows], at, sizes[now], tried, self.rounds)
                better = value - reached[now] > self.penalty * np.log(n_words[now] + 1.0)
                took = now[better]
                chosen[took], shares[took], reached[took] = tried[better], found[better], value[better]
                stopped[now[~better]] = True
            open_ = open_[~stopped[open_]]
        return shares, sure, familiar


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", keep: Sequence[str] | None = None, penalty: float = 6.0
) -> DataFrame:
    """One row per text: ``doc``, lang_pred, share, score, familiar and ``languages`` (each with its share).

    ``lang_pred`` is the language with the largest share; ``score`` is that
    share times the probability that the language explains the whole text
    better than the others.  ``familiar`` is the share of letters in words that some
    language makes likelier than chance: near 1 for texts in a learned language, near 0 for
    noise and for unlearned languages.  Null texts and texts without letters are
    ``und`` with score 0 and no languages.  Every word of a text counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # SLOTS numbers for each language
    fields = [
        T.StructField("lang_pred", T.StringType()), T.StructField("share", T.DoubleType()), T.StructField("score", T.DoubleType()), T.StructField("familiar", T.DoubleType()),
        T.StructField("languages", T.ArrayType(T.StructType([T.StructField("lang", T.StringType()), T.StructField("share", T.DoubleType())]))),
    ]
    return map_texts(docs, text, keep, lambda: LanguageMixer(shared.value, penalty), fields, BATCH_BYTES)
