"""The report: one complete, merged record per order, sorted by name.

    sheets + rows -> conform -> clean names -> [keep requested names]
                  -> orders: first row per sheet, first non-null per column
                  -> people: the same over ID-less rows
                  -> keep orders with ID and both names -> fill gaps from people
                  -> sort by first name, last name, order ID

Searching by names filters source rows before anything merges, so a lab row
without names is lost even when it carries a requested person's order; to
look people up in the complete report, filter the report instead
(``search_complete_records``).

People are keyed by exact cleaned names by default, so namesakes with
different birth dates share one record and may lend each other details; pass
``with_dob=True`` for a person key that includes the date of birth.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.operators.conform import SHEET_PROVENANCE, clean_names, conform_sheets, header_conflicts
from sheetfold.operators.merge import (
    PATH_PRECEDENCE,
    RANK_PRECEDENCE,
    enrich_orders,
    gather,
    keep_first_per_sheet,
    merge_first_non_null,
    kept_order_rows,
    kept_person_rows,
    merge_orders,
    merge_people,
    person_key,
    require_identity,
)
from sheetfold.operators.order import report_order
from sheetfold.sources.config import RecordSchema


def staged_rows(sheets: DataFrame, rows: DataFrame, schema: RecordSchema, provenance: tuple[str, ...] = SHEET_PROVENANCE) -> DataFrame:
    """Conformed rows with cleaned names: the input of every merge and search."""
    return clean_names(conform_sheets(sheets, rows, schema, provenance), schema)


def stage(staged: DataFrame, path: str) -> DataFrame:
    """Write staged rows as Parquet and read them back.

    Both merge branches and every later search then scan a pruned columnar
    table instead of re-running the conform join, and the lineage is cut.
    """
    staged.write.mode("errorifexists").parquet(path)
    return staged.sparkSession.read.parquet(path)


def rank_sheets(sheets: DataFrame, path: str) -> DataFrame:
    """The sheets with ``sheet_rank``, a number that grows in path order; it has gaps.

    The merge compares where every single value comes from.  A number takes the
    place of the path there, which would be shuffled once for each column.  The
    ranks are written to ``path``, so that a task that runs again finds the same.
    """
    ordered = sheets.orderBy(*PATH_PRECEDENCE).withColumn(RANK_PRECEDENCE[0], F.monotonically_increasing_id())
    return stage(ordered, path)


def filter_by_names(clean: DataFrame, requests: DataFrame, schema: RecordSchema) -> DataFrame:
    """Rows whose cleaned (first, last) pair is requested; a repeated request adds nothing.

    A left-semi join: the request table may be of any size, and AQE broadcasts
    it when it is small.
    """
    req = requests.select(
        F.col("first_name").alias(schema.first_col), F.col("last_name").alias(schema.last_col)
    )
    return clean.join(req, [schema.first_col, schema.last_col], "left_semi").select(*clean.columns)


def merged_tables(
    clean: DataFrame,
    schema: RecordSchema,
    key: Sequence[str] | None = None,
    precedence: Sequence[str] = PATH_PRECEDENCE,
) -> tuple[DataFrame, DataFrame]:
    """(orders, people) before enrichment."""
    key = tuple(key or person_key(schema))
    orders = merge_orders(kept_order_rows(clean, schema), schema, precedence)
    people = merge_people(kept_person_rows(clean, schema, key), schema, key, precedence)
    return orders, people


def write_merged_tables(
    clean: DataFrame,
    schema: RecordSchema,
    path: str,
    key: Sequence[str] | None = None,
    precedence: Sequence[str] = PATH_PRECEDENCE,
) -> tuple[DataFrame, DataFrame]:
    """(orders, people) from one pass over the staged rows, written once under ``path``.

    A row is either an order row or an ID-less person row, so both merges run
    as one: one dedupe window and one first-non-null aggregation keyed by
    (branch, key), over a single scan of the source.  The merged records are
    written with their branch and read back twice; the branch filter then
    reaches the Parquet scan.
    """
    key = tuple(key or person_key(schema))
    s = schema
    is_order = F.col(s.id_col).isNotNull()
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()
    rows = clean.filter(is_order | has_key).withColumn("_branch", F.when(is_order, "order").otherwise("person"))
    slots = [F.when(is_order, F.col(s.id_col)).alias("_k0")] + [
        F.when(~is_order, F.col(k)).alias(f"_k{i + 1}") for i, k in enumerate(key)
    ]
    rows = rows.select("*", *slots)
    kcols = [f"_k{i}" for i in range(len(key) + 1)]
    kept = keep_first_per_sheet(rows, ["_branch", *kcols])
    merged = merge_first_non_null(gather(kept, ["_branch", *kcols]), ["_branch", *kcols], s.names, precedence)
    merged.select("_branch", *s.names).write.mode("errorifexists").parquet(path)
    back = clean.sparkSession.read.parquet(path)
    orders = back.filter(F.col("_branch") == "order").select(*s.names)
    people = back.filter(F.col("_branch") == "person").select(*s.names)
    return orders, people


def report_from_merged(orders: DataFrame, people: DataFrame, schema: RecordSchema, key: Sequence[str] | None = None) -> DataFrame:
    """Orders with ID and both names, gaps filled from people.

    The identity filter runs before the fill: the fill can supply neither an
    ID nor a name, and dropping nameless orders first keeps them out of the
    join's shuffle.
    """
    return enrich_orders(require_identity(orders, schema), people, schema, key)


def build_report(
    clean: DataFrame,
    schema: RecordSchema,
    requests: DataFrame | None = None,
    key: Sequence[str] | None = None,
    precedence: Sequence[str] = PATH_PRECEDENCE,
) -> DataFrame:
    """The unsorted report from staged rows; with ``requests``, the name search."""
    if requests is not None:
        clean = filter_by_names(clean, requests, schema)
    orders, people = merged_tables(clean, schema, key, precedence)
    return report_from_merged(orders, people, schema, key)


def write_sorted_report(report: DataFrame, schema: RecordSchema, path: str) -> DataFrame:
    """Write the report in its total order; part files hold consecutive ranges."""
    report.orderBy(*report_order(schema)).write.mode("errorifexists").parquet(path)
    return report.sparkSession.read.parquet(path)


def run_report(
    sheets: DataFrame,
    rows: DataFrame,
    schema: RecordSchema,
    out_dir: str,
    requests: DataFrame | None = None,
    key: Sequence[str] | None = None,
    stage_rows: bool = False,
    one_pass: bool = False,
) -> DataFrame:
    """Quarantine, merge and write the sorted report under ``out_dir``.

    Writes ``quarantine`` (sheets with two spellings of one column, by path
    and sheet), ``sheets`` (all of them, ranked) and ``report``; with ``stage_rows`` also ``staged``
    (conformed rows with cleaned names), which both merge branches then
    read.  Without it the two branches each scan the source, which costs
    less than writing and re-reading the rows, and Catalyst prunes each scan
    to the columns its branch needs.  With ``one_pass`` both merges run over
    one scan and the merged records are written to ``merged`` first
    (``write_merged_tables``); that saves a scan and conform pass where they
    dominate, at the cost of one write.  Returns the written report.
    """
    header_conflicts(sheets, schema).write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    ranked = rank_sheets(sheets, os.path.join(out_dir, "sheets"))
    clean = staged_rows(ranked, rows, schema, (*SHEET_PROVENANCE, *RANK_PRECEDENCE))
    if stage_rows:
        clean = stage(clean, os.path.join(out_dir, "staged"))
    if one_pass:
        if requests is not None:
            clean = filter_by_names(clean, requests, schema)
        orders, people = write_merged_tables(clean, schema, os.path.join(out_dir, "merged"), key, RANK_PRECEDENCE)
        report = report_from_merged(orders, people, schema, key)
    else:
        report = build_report(clean, schema, requests, key, RANK_PRECEDENCE)
    return write_sorted_report(report, schema, os.path.join(out_dir, "report"))
