"""Jobs for each step of the merge, from configuration to the sorted report."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.functions.text import capitalize_name as capitalize_expr, clean_name, full_name_key as full_name_expr, strip_whitespace as strip_expr
from sheetfold.jobs.context import Context
from sheetfold.operators import conform as C
from sheetfold.operators import merge as M
from sheetfold.operators.order import ranked_report
from sheetfold.plans import consolidate as P
from sheetfold.sources import config as cfg
from sheetfold.sources import requests as req

# Files that arrived before this instant form the existing table; later ones the newer table.
FILL_CUTOFF = dt.datetime(2021, 7, 1, tzinfo=dt.timezone.utc)


def load_schema_table(spark: SparkSession, folder: str) -> DataFrame:
    """Markers, standard headers and aliases in report order."""
    return cfg.load_schema_table(Context(spark, folder).corpus.schema_lines)


def build_alias_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted header spelling and its marker."""
    return cfg.build_alias_table(cfg.load_schema_table(Context(spark, folder).corpus.schema_lines))


def rename_aliases(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return C.rename_aliases(ctx.sheets, ctx.schema)


def skip_invalid_sheets(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return C.skip_invalid_sheets(ctx.sheets, ctx.schema)


def header_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return C.header_conflicts(ctx.sheets, ctx.schema)


def validate_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Status per sheet; conflict sheets are also written as a quarantine list."""
    ctx = Context(spark, folder)
    out = ctx.out_dir("validate_sheets")
    result = C.validate_sheets(ctx.sheets, ctx.rows, ctx.schema)
    result.filter(F.col("status") == "conflict").join(
        ctx.sheets.select("sheet_id", "sheet_name"), "sheet_id"
    ).select("sheet_id", "path", "sheet_idx", "sheet_name").write.parquet(os.path.join(out, "quarantine"))
    return result


def prune_unknown_columns(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return C.prune_unknown_columns(ctx.sheets, ctx.rows, ctx.schema)


def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    return C.null_sentinels(Context(spark, folder).rows)


def pad_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return C.pad_missing_columns(ctx.sheets, ctx.rows, ctx.schema)


def drop_anonymous_rows(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return C.drop_anonymous_rows(C.pad_missing_columns(ctx.sheets, ctx.rows, ctx.schema), ctx.schema)


def conform_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows, written as a table; conflict sheets written as a quarantine list."""
    ctx = Context(spark, folder)
    out = ctx.out_dir("conform_sheets")
    C.header_conflicts(ctx.sheets, ctx.schema).write.parquet(os.path.join(out, "quarantine"))
    staged = C.conform_sheets(ctx.sheets, ctx.rows, ctx.schema)
    return P.stage(staged.select("sheet_id", "row_idx", *C.SHEET_PROVENANCE, *ctx.schema.names), os.path.join(out, "staged"))


def _raw_names(ctx: Context) -> DataFrame:
    anon = C.drop_anonymous_rows(C.pad_missing_columns(ctx.sheets, ctx.rows, ctx.schema), ctx.schema)
    s = ctx.schema
    return anon.select(F.explode(F.array(s.first_col, s.last_col)).alias("raw")).filter(F.col("raw").isNotNull()).distinct()


def strip_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    return _raw_names(Context(spark, folder)).select("raw", strip_expr("raw").alias("stripped"))


def capitalize_name(spark: SparkSession, folder: str) -> DataFrame:
    texts = _raw_names(Context(spark, folder)).select(strip_expr("raw").alias("text")).filter("text <> ''").distinct()
    return texts.select("text", capitalize_expr("text").alias("capitalized"))


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    s = ctx.schema
    anon = C.drop_anonymous_rows(C.pad_missing_columns(ctx.sheets, ctx.rows, s), s)
    return anon.select(
        "sheet_id", "row_idx", clean_name(s.first_col).alias("first_name"), clean_name(s.last_col).alias("last_name")
    )


def clean_names(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return ctx.clean().select("sheet_id", "row_idx", *ctx.schema.names)


def full_name_key(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    s = ctx.schema
    return ctx.clean().select("sheet_id", "row_idx", full_name_expr(s.first_col, s.last_col).alias("full_name"))


def split_by_key(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return C.split_by_key(ctx.clean(), ctx.schema)


def project_standard(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return C.project_standard(ctx.clean(), ctx.schema)


def dedupe_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    s = ctx.schema
    cols = ["sheet_id", "row_idx", s.id_col, s.first_col, s.last_col]
    orders, people = M.dedupe_keep_first(ctx.clean(), s)
    return orders.select(*cols).unionByName(people.select(*cols))


def merge_orders(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return M.merge_orders(M.kept_order_rows(ctx.clean(), ctx.schema), ctx.schema)


def merge_people(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return M.merge_people(M.kept_person_rows(ctx.clean(), ctx.schema), ctx.schema)


def enrich_orders(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    orders, people = P.merged_tables(ctx.clean(), ctx.schema)
    return M.enrich_orders(orders, people, ctx.schema)


def require_identity(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    orders, people = P.merged_tables(ctx.clean(), ctx.schema)
    return M.require_identity(M.enrich_orders(orders, people, ctx.schema), ctx.schema)


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of files arrived before the cutoff, gaps filled from the orders of later files."""
    ctx = Context(spark, folder)
    s = ctx.schema
    early = ctx.sheets.filter(F.col("arrived_at") < F.lit(FILL_CUTOFF))
    late = ctx.sheets.filter(~(F.col("arrived_at") < F.lit(FILL_CUTOFF)))

    def orders_of(sheets):
        return M.merge_orders(M.kept_order_rows(P.staged_rows(sheets, ctx.rows, s), s), s)

    return M.fill_missing(orders_of(early), orders_of(late), [s.id_col], s.value_names).select(*s.names)


def consolidate(spark: SparkSession, folder: str) -> DataFrame:
    """The full report, written sorted with its quarantine list and staged rows."""
    ctx = Context(spark, folder)
    return P.run_report(ctx.sheets, ctx.rows, ctx.schema, ctx.out_dir("consolidate"))


def consolidate_by_name_and_dob(spark: SparkSession, folder: str) -> DataFrame:
    """The full report with (first name, last name, date of birth) as the person key."""
    ctx = Context(spark, folder)
    key = M.person_key(ctx.schema, with_dob=True)
    return P.run_report(ctx.sheets, ctx.rows, ctx.schema, ctx.out_dir("consolidate_by_name_and_dob"), key=key)


def load_name_requests(spark: SparkSession, folder: str) -> DataFrame:
    return req.load_name_requests(Context(spark, folder).corpus.name_requests)


def validate_name_requests(spark: SparkSession, folder: str) -> DataFrame:
    return req.validate_name_requests(Context(spark, folder).corpus.name_requests)


def filter_by_names(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    requests = req.load_name_requests(ctx.corpus.name_requests)
    return P.filter_by_names(ctx.clean(), requests, ctx.schema).select("sheet_id", "row_idx", *ctx.schema.names)


def search_by_names(spark: SparkSession, folder: str) -> DataFrame:
    """The report built only from rows of requested people, written sorted."""
    ctx = Context(spark, folder)
    requests = req.load_name_requests(ctx.corpus.name_requests)
    return P.run_report(ctx.sheets, ctx.rows, ctx.schema, ctx.out_dir("search_by_names"), requests=requests)


def search_complete_records(spark: SparkSession, folder: str) -> DataFrame:
    """Requested people looked up in the complete report (filter after the merge)."""
    ctx = Context(spark, folder)
    requests = req.load_name_requests(ctx.corpus.name_requests)
    report = P.build_report(ctx.clean(), ctx.schema)
    return P.filter_by_names(report, requests, ctx.schema)


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report with its 1-based rank in report order."""
    ctx = Context(spark, folder)
    out = ctx.out_dir("sort_report")
    report = P.build_report(ctx.ranked_clean(out), ctx.schema, precedence=M.RANK_PRECEDENCE)
    return ranked_report(report, ctx.schema, out)
