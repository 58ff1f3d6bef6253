"""Jobs on the typed report: the report itself and analyses of it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sheetfold.jobs.context import Context
from sheetfold.operators.merge import RANK_PRECEDENCE
from sheetfold.plans import consolidate as P
from sheetfold.plans import typed


def _report(ctx: Context, job: str) -> DataFrame:
    """The typed report, written once, so that what follows scans a table."""
    out = ctx.out_dir(job)
    report = P.build_report(typed.typed_rows(ctx.ranked_clean(out), ctx.schema), ctx.schema, precedence=RANK_PRECEDENCE)
    return P.stage(report, os.path.join(out, "report"))


def typed_report(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted report with real dates; unfit values are listed by place in a table beside it."""
    ctx = Context(spark, folder)
    out = ctx.out_dir("typed_report")
    clean = ctx.ranked_clean(out)
    typed.unfit_values(clean, ctx.schema).write.parquet(os.path.join(out, "unfit_values"))
    report = P.build_report(typed.typed_rows(clean, ctx.schema), ctx.schema, precedence=RANK_PRECEDENCE)
    return P.write_sorted_report(report, ctx.schema, os.path.join(out, "report"))


def result_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """How long each lab takes, week by week."""
    ctx = Context(spark, folder)
    return typed.result_turnaround(typed.typed_rows(ctx.clean(), ctx.schema), ctx.schema)


def deidentified_report(spark: SparkSession, folder: str) -> DataFrame:
    """Test results without anything that tells who was tested."""
    ctx = Context(spark, folder)
    report = P.build_report(typed.typed_rows(ctx.clean(), ctx.schema), ctx.schema)  # names aren't written anywhere
    return typed.deidentified_report(report, ctx.schema)


def result_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Results by site, state and week with all subtotals."""
    ctx = Context(spark, folder)
    return typed.result_cube(_report(ctx, "result_cube"), ctx.schema)


def infection_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Cases of infection, each with its first and last positive test."""
    ctx = Context(spark, folder)
    return typed.infection_cases(_report(ctx, "infection_cases"), ctx.schema)
