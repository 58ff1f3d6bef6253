"""Name rules against Python's own string semantics."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetfold.functions.text import (
    NULL_TOKENS,
    WHITESPACE,
    capitalize_name,
    clean_name,
    full_name_key,
    null_if_token,
    snake_case,
    strip_whitespace,
)


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.o for r in df.select("i", expr(F.col("s")).alias("o")).orderBy("i").collect()]


def test_whitespace_set_is_pythons():
    assert sorted(WHITESPACE) == sorted(chr(c) for c in range(0x110000) if chr(c).isspace())


def test_strip_keeps_inner_and_zero_width(spark):
    values = ["\tada\u3000", " Mary  Ann\xa0", "\u200bzed", "\ufeffzed", "   ", ""]
    assert _apply(spark, values, strip_whitespace) == [v.strip() for v in values]


def test_capitalize_examples(spark):
    values = ["McDONALD", "smith-JONES", "éLODIE", "ßa", "ΟΔΟΣ", "MARY ANN", "O'HARA", "1abc", "ǆemal", "ﬁx"]
    assert _apply(spark, values, capitalize_name) == [v.capitalize() for v in values]
    assert _apply(spark, ["ΟΔΟΣ", "ßa"], capitalize_name) == ["Οδος", "Ssa"]


def test_blank_names_become_null(spark):
    assert _apply(spark, ["", "  \t", None, " x "], clean_name) == [None, None, None, "X"]


def test_null_tokens_are_exact(spark):
    values = ["NA", " NA ", "na", "Na", "-", "unknown", "?", "", "N/A", "null", "None"]
    out = _apply(spark, values, null_if_token)
    assert out == [None if v in NULL_TOKENS else v for v in values]
    assert out[:7] == [None, " NA ", "na", "Na", "-", "unknown", "?"]


def test_full_name_key(spark):
    df = spark.createDataFrame([("Ada", "Stone"), (None, "Stone"), (None, None)], "f string, l string")
    assert [r.k for r in df.select(full_name_key("f", "l").alias("k")).collect()] == ["Ada Stone", " Stone", " "]


def test_snake_case():
    assert snake_case("Any symptoms in the last 14 days?") == "any_symptoms_in_the_last_14_days"
    assert snake_case("Order ID") == "order_id"
    assert snake_case("Student/Employee ID #") == "student_employee_id"


names = st.text(
    alphabet=st.sampled_from(list("aAbBzZéÉßẞσΣςıİǆǅﬁ '-.") + list(WHITESPACE[:6]) + ["\u3000", "\xa0", "\u200b"]),
    max_size=12,
)


@settings(max_examples=60, deadline=None)
@given(st.lists(names, min_size=1, max_size=20))
def test_clean_equals_python(spark, values):
    expected = [v.strip().capitalize() or None for v in values]
    assert _apply(spark, values, clean_name) == expected
