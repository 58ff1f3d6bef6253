"""Files that arrive late, and the newer ones that overtook them.  All files are made up."""

import numpy as np
from pyspark.sql import functions as F

from sheetfold.plans.audits import late_files


def _sheets(df):
    """One sheet per file; times are given in seconds."""
    return df.select(F.format_string("f%06d", "id").alias("path"), F.timestamp_seconds("written").alias("modified_at"), F.timestamp_seconds("arrived").alias("arrived_at"))


def test_overtaken_equals_comparing_all_pairs(spark):
    rng = np.random.default_rng(5)
    written = rng.integers(0, 400, 1500) * 3600  # many equal times
    arrived = written + rng.choice([0, 3600, 90_000, 500_000], 1500)
    df = spark.createDataFrame([(i, int(w), int(a)) for i, (w, a) in enumerate(zip(written, arrived))], "id bigint, written bigint, arrived bigint")
    expected = {f"f{i:06d}": int(((written > written[i]) & (arrived < arrived[i])).sum()) for i in range(1500) if arrived[i] - written[i] > 86_400}
    assert {r.path: r.n_overtaken for r in late_files(_sheets(df)).collect()} == expected


def test_a_day_with_very_many_late_files(spark):
    n = 80_000  # of one day, arriving in reverse order: 3.2 billion pairs
    df = spark.range(n).select("id", F.col("id").alias("written"), (F.lit(300_000) - F.col("id")).alias("arrived"))
    found = late_files(_sheets(df)).agg(F.count("*"), F.sum("n_overtaken"), F.max("n_overtaken")).first()
    assert tuple(found) == (n, n * (n - 1) // 2, n - 1)
