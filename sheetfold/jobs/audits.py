"""Audit jobs over a corpus folder: names, requests, merge losses, headers, files, sketches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.jobs.context import Context
from sheetfold.operators import conform as C
from sheetfold.operators import merge as M
from sheetfold.plans import audits as A
from sheetfold.plans import consolidate as P
from sheetfold.plans import linkage as L
from sheetfold.plans import people
from sheetfold.sources import config as cfg
from sheetfold.sources import requests as req


def _conformed(ctx: Context) -> DataFrame:
    return C.conform_sheets(ctx.sheets, ctx.rows, ctx.schema)


def name_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.name_spelling_variants(_conformed(ctx), ctx.schema)


def namesake_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.namesake_conflicts(ctx.clean(), ctx.schema)


def orders_per_person(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.orders_per_person(P.build_report(ctx.clean(), ctx.schema), ctx.schema)


def requests_not_found(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    requests = req.load_name_requests(ctx.corpus.name_requests)
    clean = ctx.clean()
    search = P.build_report(clean, ctx.schema, requests=requests)
    return A.requests_not_found(requests, search, clean, ctx.schema)


def suggest_requested_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names near those that were requested but occur nowhere."""
    ctx = Context(spark, folder)
    return A.suggest_requested_names(req.load_name_requests(ctx.corpus.name_requests), ctx.clean(), ctx.schema)


def request_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    requests = req.load_name_requests(ctx.corpus.name_requests)
    clean = ctx.clean()
    search = P.build_report(clean, ctx.schema, requests=requests)
    complete = P.filter_by_names(P.build_report(clean, ctx.schema), requests, ctx.schema)
    return A.request_match_counts(requests, search, complete, ctx.schema)


def dropped_orders(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    clean = ctx.clean()
    orders, people = P.merged_tables(clean, ctx.schema)
    return A.dropped_orders(M.enrich_orders(orders, people, ctx.schema), clean, ctx.schema)


def people_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    clean = ctx.clean()
    orders, people = P.merged_tables(clean, ctx.schema)
    enriched = M.enrich_orders(orders, people, ctx.schema)
    return A.people_without_orders(people, enriched, M.kept_person_rows(clean, ctx.schema), ctx.schema)


def order_provenance(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.order_provenance(ctx.clean(), ctx.schema)


def enrichment_audit(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.enrichment_audit(ctx.clean(), ctx.schema)


def column_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.column_fill_rates(P.build_report(ctx.clean(), ctx.schema), ctx.schema)


def unknown_headers(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.unknown_headers(ctx.sheets, ctx.rows, ctx.schema)


def ragged_rows(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.ragged_rows(ctx.sheets, ctx.rows)


def null_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.null_token_counts(ctx.sheets, ctx.rows, ctx.schema)


def duplicate_rows_in_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return A.duplicate_rows_in_sheet(Context(spark, folder).rows)


def same_sheet_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.same_sheet_conflicts(ctx.clean(), ctx.schema)


def order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.order_conflicts(ctx.clean(), ctx.schema)


def order_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.order_id_variants(_conformed(ctx), ctx.schema)


def sheet_catalog(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.sheet_catalog(ctx.sheets, ctx.rows, ctx.schema)


def file_contribution(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    clean = ctx.clean()
    return A.file_contribution(clean, P.build_report(clean, ctx.schema), ctx.schema)


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    return A.late_files(Context(spark, folder).sheets)


def schema_config_issues(spark: SparkSession, folder: str) -> DataFrame:
    return A.schema_config_issues(cfg.load_schema_table(Context(spark, folder).corpus.schema_lines))


def approx_distinct_people(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.approx_distinct_people(ctx.clean(), ctx.schema)


def approx_distinct_orders_per_file(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.approx_distinct_orders_per_file(_conformed(ctx), ctx.schema)


def approx_top_names(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.approx_top_names(ctx.clean(), ctx.schema)


def consolidation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts at every stage from sheets to report, as one row."""
    ctx = Context(spark, folder)
    s = ctx.schema
    clean = ctx.clean()
    layout = C.sheet_layout(ctx.sheets, s)
    orders, people = P.merged_tables(clean, s)
    report = P.report_from_merged(orders, people, s)
    parts = {
        "n_sheets": ctx.sheets,
        "n_valid_sheets": layout.filter(F.col("status") == "valid"),
        "n_conflict_sheets": layout.filter(F.col("status") == "conflict"),
        "n_source_rows": ctx.rows,
        "n_conformed_rows": clean,
        "n_order_rows": M.kept_order_rows(clean, s),
        "n_person_rows": M.kept_person_rows(clean, s),
        "n_orders": orders,
        "n_people": people,
        "n_report": report,
    }
    counts = None
    for name, df in parts.items():
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("k"), "n")
        counts = one if counts is None else counts.unionByName(one)
    return counts.groupBy().pivot("k", list(parts)).agg(F.first("n")).select(
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in parts]
    )


def duplicate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.duplicate_uploads(ctx.sheets, ctx.rows)


def suggest_header_aliases(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.suggest_header_aliases(ctx.sheets, ctx.rows, ctx.schema)


def link_records(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    out = ctx.out_dir("link_records")
    return L.link_records(ctx.clean(), ctx.schema, out)


def match_people(spark: SparkSession, folder: str) -> DataFrame:
    """Which source rows are about the same person; the learned weights are in a table beside the rows."""
    ctx = Context(spark, folder)
    out = ctx.out_dir("match_people")
    found, weights = people.match_people(ctx.clean(), ctx.schema, out)
    weights.table(spark).write.parquet(os.path.join(out, "weights"))
    return found


def resolve_people_by_contacts(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    out = ctx.out_dir("resolve_people_by_contacts")
    people = M.merge_people(M.kept_person_rows(ctx.clean(), ctx.schema), ctx.schema)
    return L.resolve_people_by_contacts(people, ctx.schema, out)


def quarantine_sheets(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.quarantine_sheets(ctx.sheets, ctx.schema)


def results_by_site(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return A.results_by_site(P.build_report(ctx.clean(), ctx.schema), ctx.schema)


def person_directory(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    clean = ctx.clean()
    orders, people = P.merged_tables(clean, ctx.schema)
    report = P.report_from_merged(orders, people, ctx.schema)
    return A.person_directory(people, report, clean, ctx.schema)
