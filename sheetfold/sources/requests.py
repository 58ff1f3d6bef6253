"""People-to-look-up lists: one ``First Last`` request per line, typed by hand.

A line is cut into tokens at runs of whitespace (the 29 code points of the
name rules); the first token is the first name, the second the last name,
both capitalized like source names.  Lines with fewer than two tokens are
skipped and tokens after the second are ignored, so a first name with an
inner space cannot be requested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions.text import WHITESPACE_CLASS, capitalize_name


def request_tokens(line: str = "line") -> Column:
    return F.filter(F.split(F.col(line), WHITESPACE_CLASS + "+", -1), lambda t: t != "")


def _parsed(name_requests: DataFrame) -> DataFrame:
    tokens = request_tokens()
    ok = F.size("_t") >= 2
    return name_requests.withColumn("_t", tokens).select(
        "line_no",
        F.size("_t").cast("int").alias("n_tokens"),
        F.when(ok, capitalize_name(F.get("_t", 0))).alias("first_name"),
        F.when(ok, capitalize_name(F.get("_t", 1))).alias("last_name"),
    )


def load_name_requests(name_requests: DataFrame) -> DataFrame:
    """The distinct (first_name, last_name) pairs asked for."""
    return _parsed(name_requests).filter(F.col("first_name").isNotNull()).select("first_name", "last_name").distinct()


def validate_name_requests(name_requests: DataFrame) -> DataFrame:
    """Per line: what it asks for, whether it is skipped or partly ignored, and repeats."""
    parsed = _parsed(name_requests)
    status = (
        F.when(F.col("n_tokens") == 0, "blank")
        .when(F.col("n_tokens") == 1, "one_token")
        .when(F.col("n_tokens") >= 3, "extra_tokens")
        .otherwise("ok")
    )
    earlier = F.row_number().over(Window.partitionBy("first_name", "last_name").orderBy("line_no"))
    repeat = F.when(F.col("first_name").isNotNull(), earlier > 1).otherwise(F.lit(False))
    return parsed.select("line_no", status.alias("status"), "first_name", "last_name", "n_tokens", repeat.alias("repeat"))
