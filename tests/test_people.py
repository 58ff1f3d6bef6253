"""Telling namesakes apart.  Every person is made up."""

import random

from pyspark.sql import functions as F

from sheetfold.jobs.audits import match_people as match_job
from sheetfold.plans.consolidate import staged_rows
from sheetfold.sources.config import RecordSchema
from sheetfold.sources.tables import Corpus
from tests.helpers import corpus


def test_patient_numbers_agree(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    c = Corpus(spark, folder)
    schema = RecordSchema.from_lines(c.schema_lines)
    clean = staged_rows(c.sheets, c.sheet_rows, schema)
    found = match_job(spark, folder).join(clean, ["sheet_id", "row_idx"]).select("person", "first_name", "last_name", "order_id", "patient_id").cache()
    assert found.count() == clean.filter("first_name is not null and last_name is not null").count()
    assert found.groupBy("person").agg(F.count_distinct("first_name", "last_name").alias("n")).filter("n > 1").isEmpty()
    assert found.filter("order_id is not null").groupBy("first_name", "last_name", "order_id").agg(F.count_distinct("person").alias("n")).filter("n > 1").isEmpty()
    known = found.filter(F.col("patient_id").rlike("[0-9]"))
    whole = known.groupBy("patient_id").agg(F.count("*").alias("rows"), F.count_distinct("person").alias("n")).filter("rows > 1")
    pure = known.groupBy("person").agg(F.count_distinct("patient_id").alias("n"))
    assert whole.filter("n = 1").count() >= 0.9 * whole.count()
    assert pure.filter("n = 1").count() >= 0.97 * pure.count()
