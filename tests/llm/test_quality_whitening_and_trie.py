"""Quality rules, whitening and the conversation trie against plain versions, on small made-up rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetfold.llm.conversation_trie import CHUNK, conversation_trie, id_digests, number_turns
from sheetfold.llm.joins import join_groups
from sheetfold.llm.quality_rules import QualityRules, fit_quality_rules, score_quality, text_statistics
from sheetfold.llm.whitening import on_grid, whiten_vectors
from sheetfold.session import work_dir

WORDS = "river stone cloud paper window garden yellow simple travel answer".split()


def prose(rng, n):
    return ". ".join(" ".join(rng.choice(WORDS) + str(rng.randrange(50)) * rng.randrange(2) for _ in range(8)).capitalize() for _ in range(n))


@pytest.fixture(scope="module")
def graded(spark):
    """Made-up texts: plain prose is good; signs, capitals or one repeated word are bad."""
    rng, rows = random.Random(3), []
    for i in range(400):
        text = prose(rng, rng.randrange(1, 9))
        if i % 4 == 0:
            text = rng.choice([text.replace(" ", "$$$ "), text.upper() + "!!!", "again " * 40])
        rows.append((i, text, int(i % 4 > 0), "clash"))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, `a.b` string")


def test_quality_rules_tell_held_out_texts_apart(graded):
    learned = graded.filter("doc_id % 3 > 0").select("doc_id", "quality")
    rules = fit_quality_rules(graded.drop("quality"), learned)
    assert 0 < len(rules.rules) < 60
    found = score_quality(graded.filter("doc_id % 3 = 0"), rules).select("doc.quality", "doc.`a.b`", "score").collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert np.mean([(r.score >= 0.5) == r.quality for r in found]) > 0.97


def test_compiled_rules_equal_their_plain_reading(graded):
    rules = fit_quality_rules(graded.drop("quality"), graded.select("doc_id", "quality"))
    values = text_statistics(F.col("text"))
    stats = {r.doc_id: r for r in graded.select("doc_id", *[v.alias(n) for n, v in values.items()]).collect()}
    for r in score_quality(graded, rules, keep=["doc_id"]).select("doc.doc_id", "score").collect():
        odds = rules.intercept
        for conditions, weight in rules.rules:
            if all((stats[r.doc_id][c.statistic] > c.threshold) == c.above for c in conditions):
                odds += weight
        assert r.score == pytest.approx(1 / (1 + np.exp(-odds)))


def test_quality_of_odd_texts_and_labels(spark, graded):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, " \n"), (4, "x " * 200_000)], "doc_id long, text string")
    labels = graded.select("doc_id", "quality")
    scores = score_quality(docs, fit_quality_rules(graded, labels)).collect()
    assert len(scores) == 5 and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if not r.doc.text}) == 1  # null counts as empty
    assert fit_quality_rules(docs, labels.limit(0)) == QualityRules(0.0)
    only_good = fit_quality_rules(graded, labels.filter("quality = 1").union(spark.createDataFrame([(0, None), (1, 7)], "doc_id long, quality int")))
    assert not only_good.rules and only_good.intercept > 0
    assert score_quality(docs.limit(0), only_good).count() == 0


def test_a_bound_on_labelled_rows_keeps_a_part(graded):
    rules = fit_quality_rules(graded.drop("quality"), graded.select("doc_id", "quality"), max_rows=200)
    assert rules.rules


def whitened(df, spark, **options):
    return whiten_vectors(df, work_dir(spark, "test_whitening"), **options)


def test_whitening_equals_a_plain_version(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 40).astype(int) + 10**6
    x[:120] = x[0]  # one vector on two fifths of all rows
    df = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(x)], "vec_id long, vector array<bigint>, `a.b` string").repartition(4)
    for copies in (True, False):
        fit = x if copies else np.unique(x, axis=0)
        n, s = len(fit), fit.sum(0)
        z = (n * x - s) / n
        variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
        plain = z @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
        rows = whitened(df, spark, components=4, count_copies=copies).collect()
        assert sorted(r.doc.vec_id for r in rows) == list(range(300))
        for r in rows:
            i = r.doc.vec_id
            assert r.n == n and int(r.deviation) == int(((n * x[i] - s) ** 2).sum())
            assert np.abs(r.whitened) == pytest.approx(np.abs(plain[i]), abs=1e-8)
            assert r.explained == pytest.approx((variances[::-1] / variances.sum())[:4])
            assert r.identity_error < 1e-9


def test_odd_vectors(spark):
    rows = [(0, None), (1, []), (2, [1, None]), (3, [1, 2, 3]), (4, [5, 5]), (5, [5, 9]), (6, [5, 9])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    found = {r.doc.vec_id: r for r in whitened(df, spark).collect()}
    assert set(found) == {4, 5, 6}
    assert found[4].whitened[0] == pytest.approx(-2 * found[5].whitened[0]) and found[4].whitened[1] is None
    assert list(found[4].explained) == [1.0, 0.0]
    same = whitened(df.filter("vec_id = 5"), spark).first()
    assert list(same.whitened) == [None, None] and same.deviation == 0
    assert whitened(df.limit(0), spark).count() == 0 and whitened(df.filter("vec_id < 3"), spark).count() == 0
    huge = spark.createDataFrame([(0, [2**61, 0]), (1, [-(2**61), 1])], "vec_id long, vector array<bigint>")
    assert {int(r.deviation) for r in whitened(huge, spark).collect()} == {2**124 + 1}


def test_grid_leaves_out_what_is_not_a_number(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame([([0.5, -0.0001],), ([nan],), ([inf],), ([None],), (None,), ([1e300],)], "v array<double>")
    assert [r[0] for r in df.select(on_grid("v", 1024, 7)).collect()] == [[519, 6], None, None, None, None, None]


def plain_trie(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    for k in members:
        if k:
            children[k[:-1]].append(k)
    totals = {}
    for k in sorted(members, key=len, reverse=True):
        own = (len(members[k]) - 1) * len(k[-1][1].encode()) if k else 0
        totals[k] = sum(totals[j][0] for j in children[k]) or 1, own + sum(totals[j][1] for j in children[k])
    digest = {k: hashlib.sha256(",".join(map(str, sorted(ends[k]))).encode()).hexdigest() for k in members}
    return sorted(
        (len(k), min(m), min(members[k[:-1]]) if k else -1, len(m), len(children[k]), *totals[k], digest[k]) for k, m in members.items()
    )


def trie_rows(df):
    rows = df.select("depth", "conv_id", F.coalesce("parent_conv_id", F.lit(-1)), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return sorted(map(tuple, rows.collect()))


def test_trie_equals_a_plain_version(spark):
    """Made-up chats that share openings; some have no turns, one is long, many are equal."""
    rng = random.Random(8)
    chats = {c: [(rng.choice(["user", "bot"]), rng.choice(["", "hé", "yes", "no"])) for _ in range(rng.randrange(0, 7))] for c in range(-3, 90)}
    chats.update({c: [("user", "hello"), ("bot", "hi there")] for c in range(100, 160)})
    chats[200] = [("user", "hello")] + [("bot", str(i % 3)) for i in range(70)]
    rows = [(c, i, r or None, t or None, "clash") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", "clash")], "conv_id long, turn int, role string, text string, `a.b` string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = conversation_trie(turns.repartition(5), work_dir(spark, "test_trie"), ids)
    assert trie_rows(found) == plain_trie(chats)


def test_trie_of_odd_tables(spark):
    turns = spark.createDataFrame([(1, None, "a", "x"), (1, 3, "a", "y"), (1, 3, "a", "y"), (2, 3, "a", "x")], "conv_id long, turn int, role string, text string")
    found = conversation_trie(turns, work_dir(spark, "test_trie"))
    assert trie_rows(found) == plain_trie({1: [("a", "x"), ("a", "y"), ("a", "y")], 2: [("a", "x")]})
    assert conversation_trie(turns.limit(0), work_dir(spark, "test_trie")).count() == 0
    alone = conversation_trie(turns.limit(0), work_dir(spark, "test_trie"), turns.select("conv_id"))
    assert trie_rows(alone) == plain_trie({1: [], 2: []})


def test_turns_of_a_long_conversation_are_numbered_over_tasks(spark):
    turns = spark.createDataFrame([(c, i) for c, n in ((1, 3), (2, 5000), (3, 1)) for i in range(n)], "conv_id long, turn long").repartition(6)
    numbered = number_turns(turns, "conv_id", ["turn"], work_dir(spark, "test_turns"))
    assert numbered.filter("place = turn + 1").count() == 5004


def test_digests_join_chunks_in_order(spark):
    ids = [-5, 3, CHUNK - 1, CHUNK, 3 * CHUNK + 7, 40 * CHUNK]
    ends = spark.createDataFrame([(1, 2, 3, i) for i in reversed(ids)] + [(1, 2, 4, 9)], "depth long, a long, b long, id long")
    found = {r.b: r.ends_sha256 for r in id_digests(ends).collect()}
    assert found == {3: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), 4: hashlib.sha256(b"9").hexdigest()}


def test_common_groups_join_like_others(spark):
    rows = spark.createDataFrame([(i, min(i, 1500)) for i in range(3000)], "i long, g long")
    groups = rows.groupBy("g").agg(F.count("*").alias("n"))
    joined = join_groups(rows, groups, ["g"], "n", 3000)
    assert joined.count() == 3000 and joined.filter("n = 1500").count() == 1500
