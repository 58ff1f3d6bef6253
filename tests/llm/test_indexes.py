"""The compressed indexes against plain searches."""

import numpy as np
import pytest
from pyarrow import fs

from sheetfold.llm.elias_fano import EliasFano
from sheetfold.llm.fm_index import FMIndex
from sheetfold.llm.ngram_trie import NgramTrie, counts_of
from sheetfold.llm.training_order import permute


@pytest.mark.parametrize("seed", range(8))
def test_full_text_search(seed):
    rng = np.random.default_rng(seed)
    text = rng.integers(0, 4, 150)
    text[-1] = 0
    patterns, lengths = rng.integers(1, 4, (40, 4)), rng.integers(1, 5, 40)
    index = FMIndex(text, 3, sample_rate=5)
    low, high = index.search(patterns, lengths)
    for p, n, a, b in zip(patterns, lengths, low, high):
        places = [i for i in range(len(text) - n + 1) if (text[i : i + n] == p[:n]).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == places


@pytest.mark.parametrize("top", [1, 7, 1 << 20, 1 << 63])
@pytest.mark.parametrize("n", [0, 1, 300])
def test_sorted_numbers(n, top):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, top, n, dtype=np.uint64))
    coded = EliasFano.from_parts(*EliasFano.encode(values).parts())
    assert (coded.get(np.arange(n)) == values).all()
    asked = np.concatenate([values, rng.integers(0, top + 2, 200, dtype=np.uint64), np.array([0, 2**64 - 1], np.uint64)])
    at, equal = coded.successor(asked)
    assert (at == np.searchsorted(values, asked)).all() and (equal == np.isin(asked, values)).all()


def test_trie_of_pairs(tmp_path):
    rng = np.random.default_rng(1)
    contexts, successors = rng.integers(0, 30, 900).astype(np.uint64), rng.integers(0, 40, 900).astype(np.uint64)
    counts = rng.integers(0, 3, 900)
    NgramTrie.build(contexts, counts, contexts, successors, counts).save(fs.LocalFileSystem(), f"{tmp_path}/trie")
    trie = NgramTrie.open(fs.LocalFileSystem(), f"{tmp_path}/trie")
    asked = np.arange(32, dtype=np.uint64)
    found = trie.pair_codes(asked, np.full(32, 42), np.tile(np.arange(42, dtype=np.uint64), 32)).reshape(32, 42)
    for h in range(32):
        assert trie.word_counts(asked)[h] == counts[contexts == h].sum()
        for w in range(42):
            true = counts[(contexts == h) & (successors == w)].sum()
            assert true * 0.88 <= counts_of(found[h, w]) <= true


@pytest.mark.parametrize("n", [1, 2, 5, 1000, 4097])
def test_permutation(n):
    order = permute(np.arange(n), n, key=3)
    assert sorted(order.tolist()) == list(range(n))
    assert n < 100 or (order != permute(np.arange(n), n, key=4)).any()
