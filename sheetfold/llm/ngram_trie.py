"""One shard of an n-gram model: a trie of contexts and the words that follow them.

Levels are Elias-Fano sequences in one Arrow file, which readers map into
memory.  The first level holds the contexts (hashes of one word or more), monotone pointers say where
each context's successors begin, and the second level holds the successors
relative to their context.  A pair's count is quantised to a byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sheetfold.llm.elias_fano import EliasFano

# Codes are steps of the log of a pair's count.
STEP = 0.12


def quantise(counts: np.ndarray) -> np.ndarray:
    """Codes from 1 on, rounded down, so that probabilities never add up to more than 1."""
    return np.minimum(1 + np.floor(np.log(counts) / STEP + 1e-9), 255).astype(np.uint8)


def counts_of(codes: np.ndarray) -> np.ndarray:
    """The counts that codes stand for; 0 for pairs not in the model."""
    table = np.exp(STEP * (np.arange(256) - 1.0))
    table[0] = 0
    return table[codes]


def most_counts() -> np.ndarray:
    """The largest count that each code may stand for; exact for counts up to 8."""
    most = np.floor(np.exp(STEP * np.arange(256)))
    most[0] = 0
    return most


class NgramTrie:
    LEVELS = ("words", "contexts", "pointers", "successors")

    def __init__(self, levels: dict[str, EliasFano], counts: np.ndarray, codes: np.ndarray):
        self.levels, self.counts, self.codes = levels, counts, codes

    @classmethod
    def build(cls, words: np.ndarray, counts: np.ndarray, contexts: np.ndarray, successors: np.ndarray, pair_counts: np.ndarray) -> NgramTrie:
        """From words with counts, and pairs of a context and a 32-bit successor, in any order and repeated."""
        words, at = np.unique(words, return_inverse=True)
        counts = np.bincount(at, counts, len(words)).astype(np.int64)
        known, at = np.unique(contexts, return_inverse=True)
        keys, at = np.unique((at.astype(np.uint64) << np.uint64(32)) | successors, return_inverse=True)
        pair_counts = np.bincount(at, pair_counts, len(keys))
        keys, pair_counts = keys[pair_counts > 0], pair_counts[pair_counts > 0]
        owner, following = (keys >> np.uint64(32)).astype(np.int64), keys & np.uint64(0xFFFFFFFF)
        degree = np.bincount(owner, minlength=len(known))
        known, degree = known[degree > 0], degree[degree > 0]
        pointers = np.concatenate(([0], np.cumsum(degree)))
        # Each context counts on from the last successor of the one before, which keeps the level sorted.
        bases = np.concatenate(([0], np.cumsum(following[pointers[1:] - 1] + np.uint64(1), dtype=np.uint64)))[:-1].astype(np.uint64)
        levels = {
            "words": words[counts > 0], "contexts": known, "pointers": pointers, "successors": following + np.repeat(bases, degree),
        }
        return cls({k: EliasFano.encode(v) for k, v in levels.items()}, counts[counts > 0], quantise(pair_counts))

    def save(self, store, path: str) -> None:
        parts = [p for k in self.LEVELS for p in self.levels[k].parts()] + [self.counts.tobytes(), self.codes.tobytes()]
        row = pa.record_batch([pa.array([p], pa.large_binary()) for p in parts], [str(i) for i in range(len(parts))])
        with store.open_output_stream(path) as out, pa.ipc.new_file(out, row.schema) as f:
            f.write_batch(row)

    @classmethod
    def open(cls, store, path: str) -> NgramTrie:
        """Map the file into memory if it is local, else read it."""
        source = pa.memory_map(path) if store.type_name == "local" else store.open_input_file(path)
        row = pa.ipc.open_file(source).get_batch(0)
        parts = [c[0].as_buffer() for c in row.columns]
        levels = {k: EliasFano.from_parts(*parts[4 * i : 4 * i + 4]) for i, k in enumerate(cls.LEVELS)}
        return cls(levels, np.frombuffer(parts[-2], np.int64), np.frombuffer(parts[-1], np.uint8))

    def unpacked(self) -> NgramTrie:
        """The trie with all levels ready for very many queries."""
        for level in self.levels.values():
            level.unpacked()
        return self

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        at, known = self.levels["words"].successor(words)
        found = np.zeros(len(words), np.int64)
        found[known] = self.counts[at[known]]
        return found

    def pair_codes(self, contexts: np.ndarray, degrees: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """The code of each pair, or 0.

        The first ``degrees[0]`` successors belong to the first context, and so on.
        """
        at, known = self.levels["contexts"].successor(contexts)
        at, asked = at[known], np.flatnonzero(np.repeat(known, degrees))
        begin, end = (self.levels["pointers"].get(at + i).astype(np.int64) for i in (0, 1))
        base = np.where(begin > 0, self.levels["successors"].get(np.maximum(begin - 1, 0)) + np.uint64(1), np.uint64(0))
        end, base = np.repeat(end, degrees[known]), np.repeat(base, degrees[known])
        place, equal = self.levels["successors"].successor(base + successors[asked])
        equal &= place < end  # else it is a successor of a later context
        codes = np.zeros(len(successors), np.uint8)
        codes[asked[equal]] = self.codes[place[equal]]
        return codes
