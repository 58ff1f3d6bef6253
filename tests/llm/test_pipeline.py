"""The corpus pipeline: what each stage drops, and a run from start to end."""

import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import drop_contaminated, drop_near_duplicates, keep_languages

SYLLABLES = {"en": ["the", "ing", "er", "and", "st", "th"], "it": ["che", "gli", "zio", "ne", "una", "della"]}
SCHEMA = "doc_id long, text string, lang string, source string, `a.b` int"


def prose(rng, lang, n=120):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in two invented languages; a third of them has no label."""
    rng = random.Random(11)
    return [(i, prose(rng, "en" if i % 2 else "it"), ("en" if i % 2 else "it") if i % 3 else None, "s", i) for i in range(60)]


def test_the_language_estimate_decides(spark, rows):
    rng = random.Random(1)
    noise = " ".join("".join(rng.choice("qwxzjkvpbf") for _ in range(7)) for _ in range(60))
    odd = [(100, noise, None, "s", 0), (101, "Совсем другой язык без единой метки", None, "s", 0), (102, None, "en", "s", 0), (103, "12 34", "en", "s", 0)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    left = keep_languages(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id: r.lang for r in left.collect()} == {i: "en" if i % 2 else "it" for i in range(60)}
    assert {r.doc_id % 2 for r in keep_languages(spark, docs, "", languages=["en"]).collect()} == {1}
    unlabelled = keep_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert sorted(r.doc_id for r in unlabelled.collect()) == [*range(60), 100, 101]
    assert keep_languages(spark, docs.limit(0), "").count() == 0


def test_a_whole_run(spark, rows, tmp_path):
    rng = random.Random(2)
    passage = prose(rng, "en", 40)
    dirty = [
        (200, rows[1][1] + " end", "en", "s", 0), (201, rows[1][1], "en", "s", 0), (202, "Before. " + passage + " after.", "en", "s", 0), (203, None, None, None, None),
    ]
    columns = list(zip(*rows, *dirty))
    names = ["doc_id", "text", "lang", "source", "a.b"]
    pq.write_table(pa.table([pa.array(c) for c in columns], names), os.path.join(tmp_path, "documents.parquet"))
    pq.write_table(pa.table({"item_id": [1], "text": [passage]}), os.path.join(tmp_path, "benchmark.parquet"))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, docs, str(tmp_path)).collect()) == [*range(60), 202, 203]
    assert sorted(r.doc_id for r in drop_contaminated(spark, docs, str(tmp_path)).collect()) == [*range(60), 200, 201, 203]
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(range(60))
    for i in range(60):
        mine = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.start)
        assert sum(r.length for r in mine) == mine[0].doc_tokens and np.frombuffer(mine[-1].ids, "<u4")[-1] == 2
