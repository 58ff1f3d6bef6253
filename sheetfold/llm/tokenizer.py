"""Tokenize whole texts quickly: each distinct chunk of text is encoded once per worker.

The tokenizers used here never join characters across the start of white
space, so the tokens of a text are those of its chunks in order.  Chunks repeat
far more often than texts, and plain chunks split further into a word and the
signs after it, which repeat more often still.  Both are remembered, up to a
bound.  Each encoder compares itself with the tokenizer on a probe text first;
if a tokenizer works otherwise, whole texts go to it.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import accumulate

import numpy as np

from sheetfold.llm.memory import held

# White space as the tokenizers' patterns define it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# White space together with the word that follows it.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# A plain chunk: a line break or not, a word of Latin letters with or without its space, and signs.
PLAIN = re.compile(r"(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# The vocabulary writes bytes as letters: printable Latin-1 as itself, the others from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = dict(zip((b for b in range(256) if b not in _PRINTABLE), map(chr, range(256, 512))))
PROBE = "Über 12 plain words, 'quoted'; it's\n\nA test.\n New  line\tof it... (x)\n"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, to send to the tasks (a few MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def as_letters(word: str) -> str:
    """A word as the vocabulary writes its UTF-8 bytes."""
    return word if word.isascii() and word.isalpha() else word.encode().decode("latin-1").translate(BYTE_LETTERS)


class _Remembered(dict):
    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value


class _Encoder:
    """What both encoders share: chunks and words with their derived bytes."""

    def __init__(self, definition: str, remembered: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.remembered = remembered
        self.words, self.chunks = _Remembered(self.of_word), _Remembered(self.of_chunk)
        self.whole = False
        self.whole = any(self.encode(t) != self.derive(t) for t in (PROBE, PROBE * 2))

    def encode(self, text: str) -> bytes:
        if self.whole:
            return self.derive(text)
        for memory in (self.words, self.chunks):
            if len(memory) > self.remembered:
                memory.clear()
        return self.join(text)


class ChunkEncoder(_Encoder):
    """Token ids of texts, as little-endian unsigned 32-bit numbers."""

    def derive(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of_word(self, word: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(as_letters(word))]).tobytes()

    def of_chunk(self, chunk: str) -> bytes:
        plain = PLAIN.fullmatch(chunk)
        if plain is None:
            return self.derive(chunk)
        word = self.words[plain[2].lower()]
        return word + self.words[plain[3]] if plain[3] else word

    def join(self, text: str) -> bytes:
        return b"".join(map(self.chunks.__getitem__, text.replace("\n", " ").split(" ")))


class OffsetEncoder(_Encoder):
    """The first character of each token and the one after its last, as unsigned 32-bit pairs."""

    def derive(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).offsets, "<u4").tobytes()

    def of_word(self, word: str) -> list[tuple[int, int]]:
        """The spans of a word's tokens; tokens that share a character both have all of it."""
        lengths = [len(t.value) for t in self.tokenizer.model.tokenize(as_letters(word))]
        ends = [*accumulate(lengths)]
        if word.isascii():
            return [*zip([0, *ends], ends)]
        char = [i for i, c in enumerate(word) for _ in c.encode()]
        return [(char[end - n], char[end - 1] + 1) for end, n in zip(ends, lengths)]

    def of_chunk(self, chunk: str) -> bytes:
        plain = PLAIN.fullmatch(chunk)
        if plain is None:
            return self.derive(chunk)
        spans, at = array("I"), 0
        for part in plain.groups():
            if part:
                for start, end in self.words[part]:
                    spans.append(at + start)
                    spans.append(at + end)
                at += len(part)
        return spans.tobytes()

    def join(self, text: str) -> bytes:
        chunks = CHUNK.findall(text)
        parts = list(map(self.chunks.__getitem__, chunks))
        found = np.frombuffer(b"".join(parts), "<u4").reshape(-1, 2)
        lengths = np.fromiter(map(len, chunks), np.uint32, len(chunks))
        tokens = np.fromiter(map(len, parts), np.int64, len(parts)) // 8
        return (found + np.repeat(np.cumsum(lengths, dtype=np.uint32) - lengths, tokens)[:, None]).tobytes()

    def offsets(self, text: str) -> np.ndarray:
        return np.frombuffer(self.encode(text), "<u4").reshape(-1, 2).astype(np.int64)


def encoder(kind: type, definition: str) -> _Encoder:
    """The worker's encoder, which keeps its memory from task to task."""
    return held((kind, definition), lambda: kind(definition))
