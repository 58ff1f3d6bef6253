"""Corrected reports against full merges, and near names against all pairs.  All names are made up."""

import random

import pytest

from sheetfold.operators.near_names import SHORT, near_pairs
from sheetfold.plans.audits import suggest_requested_names
from sheetfold.sources.config import RecordSchema
from sheetfold.sources.tables import Corpus
from tests.helpers import corpus, record_schema


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    c = Corpus(spark, f"{data_dir}/sf0.001")
    return c.sheets, c.sheet_rows, RecordSchema.from_lines(c.schema_lines)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_pairs_equal_all_pairs(spark):
    rng = random.Random(4)

    def changed(t):
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(t) + 1)
            t = rng.choice([t[:i] + rng.choice("abé") + t[i:], t[:i] + t[i + 1 :], t[:i] + "b" + t[i + 1 :]])
        return t

    lengths = [0, 1, 2, 3, 5, 8, 8, 8, SHORT - 3, SHORT - 2, SHORT - 1, SHORT, SHORT + 1, SHORT + 2, SHORT + 3, 90]
    asked = ["".join(rng.choice("abé") for _ in range(n)) for n in lengths for _ in range(3)]
    known = [changed(t) for t in asked for _ in range(4)]
    found = near_pairs(*(spark.createDataFrame([(t,) for t in set(x)], f"{n} string") for x, n in ((asked, "text"), (known, "near"))))
    plain = {(a, b, edits(a, b)) for a in asked for b in known if abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain


def test_suggested_names(spark, data_dir):
    schema = record_schema(spark)
    names = [("Ada", "Varby"), ("Ada", "Varby"), ("Ida", "Varby"), ("Bo", "Reed"), ("Bo", None), ("Mary ann", "O'hara")]
    clean = spark.createDataFrame(names, "first_name string, last_name string")
    requests = spark.createDataFrame([("Varby,", "Ada"), ("Uda", "Varby"), ("Bo", "Reed"), ("Xylo", "Quent"), ("Mary", "O'hara")], "first_name string, last_name string")
    found = rows_of(suggest_requested_names(requests, clean, schema))
    assert found == [("Uda", "Varby", "Ada", "Varby", 1, 2), ("Uda", "Varby", "Ida", "Varby", 1, 1), ("Varby,", "Ada", "Ada", "Varby", 1, 2)]
