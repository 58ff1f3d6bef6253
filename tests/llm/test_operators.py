"""Every operator against a plain version of its rule, on small made-up rows."""

import os
import random
import re
import textwrap
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetfold.llm.decontamination import find_benchmark
from sheetfold.llm.jobs import URL_RULES
from sheetfold.llm.language_mixture import fit_languages, identify_languages, rows_of_each
from sheetfold.llm.language_model import score_texts
from sheetfold.llm.license_notices import DECISIVE, NOTICES, find_licenses, pairs_of
from sheetfold.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from sheetfold.llm.neighbours import search_neighbours
from sheetfold.llm.ngram_trie import most_counts, quantise
from sheetfold.llm.packing import Limits, pack_texts
from sheetfold.llm.token_counts import count_tokens
from sheetfold.llm.tokenizer import read_tokenizer, tokenizer_path
from sheetfold.llm.training_order import read_slots, write_training_order
from sheetfold.llm.url_vocabulary import SOFT_TERMS, STRICT_TERMS, VAGUE_TERMS, judge_urls, plural
from sheetfold.session import work_dir

# Made-up texts: null, empty, white space only, one word, a long one, repeated and nearly repeated ones.
BASE = " ".join(f"word{i % 97} other{i % 89}" for i in range(400))
TEXTS = [None, "", " \n\t ", "One", "12 34 !", BASE, BASE, BASE + " tail", BASE.upper() + " Tail end", "é ß ñ. Ünï\ncode " * 3, "x " * 30_000]
SCHEMA = "doc_id long, text string, lang string, doc string, spans int, n_tokens string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else "fr", "clash", i, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(tokenizer_path("word_bpe_49k.json"))


def plain_ids(definition, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids


def test_packing_keeps_every_token_once(docs, none, tokenizer):
    limits = Limits(tokens=64, segments=5, loss_tokens=40)
    rows = pack_texts(docs, tokenizer, prompt="lang", limits=limits).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == plain_ids(tokenizer, "en" if i % 2 else "fr") + plain_ids(tokenizer, text) + [2]
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces]).tolist()[:-1]]
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        size = sum(r.length for r in pieces)
        assert [r.offset for r in pieces] == [0, *np.cumsum([r.length for r in pieces]).tolist()[:-1]]
        assert size & (size - 1) == 0 and size <= 64 and len(pieces) <= 5 and sum(r.loss_tokens for r in pieces) <= 40
    assert pack_texts(none, tokenizer).count() == 0


def test_training_order_round_trip(spark, docs, none, tokenizer):
    folder = work_dir(spark, "test_order")
    rows = write_training_order(docs, tokenizer, folder, length=32, per_shard=100).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    read = list(read_slots(os.path.join(folder, "shards"), 0, len(rows) + 5, 32, 100))
    assert len(read) == len(rows)
    found = Counter(t for r, ids in zip(rows, read) for t in ids[: r.n_tokens].tolist())
    assert found == Counter(t for text in TEXTS for t in [*plain_ids(tokenizer, text), 2])
    later = list(read_slots(os.path.join(folder, "shards"), 150, 7, 32, 100))
    assert all((a == b).all() for a, b in zip(later, read[150:157])) and len(later) == 7
    assert write_training_order(none, tokenizer, work_dir(spark, "test_order"), length=32).count() == 0


def test_section_counts(docs, none):
    definition = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    for r in count_tokens(docs, definition).collect():
        text = TEXTS[r.doc.doc_id]
        assert r.n_tokens == len(plain_ids(definition, text)) and r.n_outside == 0
        assert r.sections is None if text is None else sum(s.n_tokens for s in r.sections) == r.n_tokens
        assert text is None or "".join(text[s.start : s.stop] for s in r.sections) == text
    given = docs.filter("doc_id = 3").withColumn("at", F.expr("array(named_struct('start', 1L, 'stop', 3L))"))
    row = count_tokens(given, definition, sections="at").first()
    assert row.n_outside == row.n_tokens == 1 and row.sections[0].n_tokens == 0
    assert count_tokens(none, definition).count() == 0


def groups_by_hand(texts, words):
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(spark, docs, none, words):
    rng = np.random.default_rng(words)
    base = [f"w{i}" for i in range(120)]
    texts = dict(enumerate(TEXTS))
    for i in range(60):  # copies with a few changed words, on both sides of the threshold
        copy = base.copy()
        for at in rng.choice(120, rng.integers(0, 14), replace=False):
            copy[at] = f"new{rng.integers(1e6)}"
        texts[100 + i] = " ".join(copy)
    table = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    found = near_duplicate_groups(table, work_dir(spark, "test_groups"), words=words).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == groups_by_hand(texts, words)
    assert all(r.kept == (r.id == r.component_id) for r in found)
    assert near_duplicate_groups(none, work_dir(spark, "test_groups")).count() == 0


def test_one_of_each_group_stays(spark, docs):
    odd = docs.limit(0).union(docs).union(docs.filter("doc_id = 3")).union(docs.filter("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    left = without_near_duplicates(odd, work_dir(spark, "test_groups"))
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == sorted([0, 1, 2, 3, 4, 5, 9, 10, None], key=str)


def test_language_model(spark, docs, none):
    learn = F.col("doc_id") % 3 != 1
    rows = score_texts(docs, learn, work_dir(spark, "test_model")).collect()
    split = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, words in split.items() if i % 3 != 1 for w in words)
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        words = split[r.doc.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert r.score < 0
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert score_texts(none, learn, work_dir(spark, "test_model")).count() == 0


def test_longer_order_counts(spark):
    """Both new texts have common pairs of words only; one has them in an order that was never seen."""
    learned = ["a b c", "d b e"] * 20
    texts = spark.createDataFrame(list(enumerate([*learned, "a b c", "a b e"])), "doc_id long, text string")
    scores = {}
    for order in (2, 3, 4):
        rows = score_texts(texts, F.col("doc_id") < 40, work_dir(spark, "test_model"), order=order).collect()
        scores[order] = [r.score for r in sorted(rows, key=lambda r: r.doc.doc_id)[40:]]
    assert scores[2][0] == pytest.approx(scores[2][1])
    assert scores[3][0] > scores[3][1] + 0.1 and scores[4][0] > scores[4][1] + 0.1


def test_probabilities_add_up_to_one_at_most():
    codes = quantise(np.arange(1, 5000))
    assert (most_counts()[codes] >= np.arange(1, 5000)).all() and (most_counts()[codes][:8] == np.arange(1, 9)).all()


def test_decontamination(spark, none):
    words = [f"b{i}" for i in range(40)]
    items = [(7, " ".join(words[:20])), (7, " ".join(words[:20])), (11, "Short, ITEM"), (12, None), (13, "..."), (None, " ".join(words[20:35]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = {1: "x " + " ".join(words[3:18]) + " y short item", 2: " ".join(words[:12]), 3: None, 4: "", 5: " ".join(words[20:36]), 6: "short\nITEM " * 3}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = {1: (19, [(1, 15), (17, 2)], ["11", "7"]), 2: (12, [], []), 3: (0, [], []), 4: (0, [], []), 5: (16, [(0, 15)], []), 6: (6, [(0, 6)], ["11"])}
    for block_bytes in (1 << 20, 40):  # one block, and several that are merged
        found = find_benchmark(docs, benchmark, block_bytes=block_bytes).collect()
        assert {r.doc.doc_id: (r.n_words, [tuple(s) for s in r.spans], r.items) for r in found} == expected
    assert find_benchmark(none, benchmark).count() == 0
    assert [r.items for r in find_benchmark(docs, benchmark.limit(0)).collect()] == [[]] * 6


def test_languages(spark, data_dir, docs, none):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 3 == 1
    model = fit_languages(table.filter(~held_out))
    found = identify_languages(table.filter(held_out & F.col("lang").isNotNull()), model, keep=["lang"])
    assert found.select(F.avg((F.col("doc.lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    by_lang = {r.lang: r.text for r in table.groupBy("lang").agg(F.max_by("text", "n_chars").alias("text")).collect()}
    mixed = spark.createDataFrame([(by_lang["en"][:3000] + " " + by_lang["es"][:3000],)], "text string")
    assert sorted(x.lang for x in identify_languages(mixed, model).first().languages) == ["en", "es"]
    got = {r.doc.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [i for i in got if got[i].lang_pred == "und"] and all((got[i].lang_pred == "und") == (i in (0, 1, 2, 4)) for i in got)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert identify_languages(none, fit_languages(none)).count() == 0


def test_rare_languages_are_learned(spark):
    common = spark.range(20_000).selectExpr("id AS doc_id", "'the house' AS text", "if(id % 50 = 0, 'fr', 'en') AS lang")
    rare = spark.range(20_000, 20_003).selectExpr("id AS doc_id", "concat('das haus ', repeat('x', id - 20000)) AS text", "'de' AS lang")
    model = fit_languages(common.union(rare), max_rows=100)
    assert model.languages == ("de", "en", "fr")
    assert rows_of_each([20_000, 3, 400], 100) == 48.5 and rows_of_each([5, 7], 100) == 7 and rows_of_each([], 100) == 0


def test_license_notices(spark, docs, none):
    rows = [
        (1, "Some text here. Licensed under the Apache License, Version 2.0. More text follows."), (2, "released under the MIT license"),
        (3, "We talked about the license of the house."), (4, "This work is licensed under the GNU General Public License, version 2."),
    ]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), keep=["doc_id"]).collect()
    assert {r.doc.doc_id: r.license for r in found} == {1: "Apache-2.0", 2: "MIT", 3: None, 4: "GPL-2.0"}
    assert all(r.license is None and r.matches == [] for r in find_licenses(docs).collect())
    assert find_licenses(none).count() == 0 and find_licenses(docs, notices=[("X", "one")]).count() == len(TEXTS)


def test_wrapped_license_notices(spark):
    before, after = "Some words about a house and its garden.\nThey go on for a while", "Then other things follow, line by line.\n" * 5
    rows = []
    for name, notice in NOTICES:
        for mark in ("", "# ", " * "):  # plain text and comments
            lines = textwrap.wrap(notice, 40 if len(notice) < 80 else 72)
            whole = "\n".join(mark + x for x in [*before.split("\n"), "", *lines, "", *after.split("\n")])
            rows.append((name, whole))
    # Without an empty line around it, a notice still ends with its sentence.
    rows.append(("MIT", "A small library.\nReleased under the\nMIT License. It reads tables\nand writes them."))
    found = find_licenses(spark.createDataFrame(rows, "name string, text string")).collect()
    assert [(r.doc.name, r.license) for r in found if r.license != r.doc.name] == []


def test_url_rules_and_terms(spark):
    cases = {
        "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://badnet.com/de/": ("badnet.com", "/de/", None, "allow"),
        "https://x.example.com/de/1": ("x.example.com", "/de/1", "example.com/de/", "block"),
        "ftp://a.org?x=/fr/": ("a.org", "", None, "allow"),
        "http://free-casino.com/": ("free-casino.com", "/", None, "block"),
        "http://casinos.com/alphabet/": ("casinos.com", "/alphabet/", None, "allow"),
        "http://casinos.com/alphabet/bet": ("casinos.com", "/alphabet/bet", None, "block"),
        "http://bet.com/bets": ("bet.com", "/bets", None, "allow"),
        "http://free-bets.com/": ("free-bets.com", "/", None, "block"),
        "http://bestfreebets.com/": ("bestfreebets.com", "/", None, "block"),
        "http://pornhub.com/": ("pornhub.com", "/", None, "block"),
        "http://freeporn.com/": ("freeporn.com", "/", None, "block"),
        "http://www.pornic.fr/alphabets": ("www.pornic.fr", "/alphabets", None, "allow"),
        "http://freedom.com/betterment": ("freedom.com", "/betterment", None, "allow"),
        "http://a.com/xxx": ("a.com", "/xxx", None, "block"),
        "https://gov.uk/adult-dependants/free-school-meals": ("gov.uk", "/adult-dependants/free-school-meals", None, "allow"),
        "https://nhs.uk/sex-education/adult": ("nhs.uk", "/sex-education/adult", None, "allow"),
        "https://a.com/spam-and-malware-detection": ("a.com", "/spam-and-malware-detection", None, "allow"),
        "https://a.com/win-a-free-book": ("a.com", "/win-a-free-book", None, "allow"),
        "https://a.com/phishing": ("a.com", "/phishing", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    found = judge_urls(pages, URL_RULES).collect()
    assert {r.doc.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_terms_equal_a_plain_count(spark):
    rng = random.Random(6)
    words = [*STRICT_TERMS, *SOFT_TERMS, *VAGUE_TERMS, *[plural(t) for t in SOFT_TERMS], "garden", "alphabet", "river", "winter", "betterment"]
    words = [w for w in words if not any(t in w and t not in (w, w[:-1], w[:-2]) for t in VAGUE_TERMS + SOFT_TERMS)] * 2 + ["stone"] * 200  # no compounds
    urls = ["http://" + "".join(rng.choice(words) + rng.choice("-/._?") for _ in range(6)) for _ in range(400)]
    kinds = {form: (kind, t) for kind, terms in (("vague", VAGUE_TERMS), ("soft", SOFT_TERMS), ("strict", STRICT_TERMS)) for t in terms for form in (t, plural(t))}
    for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect():
        found = {kinds[w] for w in re.split(r"[^a-z]+", r.doc.url) if w in kinds}
        count = Counter(kind for kind, _ in found)
        assert (r.n_strict, r.n_soft) == (count["strict"], count["soft"] + bool(count["vague"])), r.doc.url


def test_similar_licenses_are_told_apart(spark):
    header = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    clauses = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\n"
    cases = {
        header.format("General Public License", "2"): "GPL-2.0", header.format("General Public License", "3"): "GPL-3.0",
        header.format("Lesser General Public License", "2.1"): "LGPL-2.1", header.format("Affero General Public License", "3"): "AGPL-3.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Not released under the MIT License.": None, "Released under the MIT License.": "MIT", clauses + "Source code must keep this notice.": "BSD-2-Clause",
        clauses + "Neither the name of Example House nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.": "BSD-3-Clause",
    }
    found = find_licenses(spark.createDataFrame([(t,) for t in cases], "text string")).collect()
    assert {r.doc.text: r.license for r in found} == cases


def test_similarity_equals_a_plain_version(spark):
    """Single lines made of notices with words dropped, doubled or swapped."""
    rng, lines = random.Random(9), []
    for _, notice in NOTICES * 6:
        words = re.sub(r"[\W_]+", " ", notice).split()
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(words))
            words[i : i + 1] = rng.choice([[], [words[i]] * 2, ["other"]])
        lines.append(" ".join(words))

    def decisive(text):
        return set(text.lower().split()) & set(DECISIVE)

    for r in find_licenses(spark.createDataFrame([(t,) for t in lines], "text string")).collect():
        pairs, scores = pairs_of(r.doc.text), []
        for name, notice in NOTICES:
            other = pairs_of(notice)
            if decisive(re.sub(r"[\W_]+", " ", notice)) == decisive(r.doc.text):
                scores.append((2 * len(pairs & other) / max(1, len(pairs) + len(other)), name))
        best = max(scores, default=(0, None))
        assert r.license == (best[1] if best[0] >= 0.8 else None), r.doc.text


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 16)).astype(np.float32)
    vectors[100:160] = 3 * vectors[100]  # equal vectors: ties go to the smaller id
    # Rows that take no part: null, empty, zero, of another length, or holding odd numbers.
    odd = [None, [], [0.0] * 16, [1.0], [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(10_000 + 20 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = search_neighbours(table, F.col("vec_id") % 20 == 0, group_rows=500).collect()
    exact, hits = vectors.astype(float), 0
    by_query = defaultdict(list)
    for r in sorted(found, key=lambda r: r.rank):
        by_query[r.query_id].append(r)
    assert set(by_query) == set(range(0, 6000, 20))
    for q, got in by_query.items():
        scores = (exact * exact[q]).sum(1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(6000), -scores))[:20]
        hits += len({r.vec_id for r in got} & set(best.tolist()))
        assert [r.rank for r in got] == list(range(1, 21)) and all(r.score == scores[r.vec_id] for r in got)
    assert hits / (20 * len(by_query)) >= 0.9
    assert [r.vec_id for r in by_query[100]] == list(range(101, 121))
    assert search_neighbours(table.limit(0), F.lit(True)).count() == 0
    few = search_neighbours(table.limit(3), F.lit(True)).collect()
    assert len(few) == 6
