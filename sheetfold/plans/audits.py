"""Audits of the corpus and of the merge: what was typed, what conflicts, what got lost.

Every audit is an aggregation planned by Catalyst.  Counts aggregate
partially on the map side, so a placeholder person or a sheet of copied rows
that holds a large share of all rows is reduced per task before it shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions.text import NULL_TOKENS, strip_whitespace, utc_day
from sheetfold.operators.conform import clean_names, placed_cells, positioned_rows, rows_per_sheet, sheet_layout
from sheetfold.operators.merge import PATH_PRECEDENCE, first_non_null, gather, kept_order_rows, kept_person_rows, person_key
from sheetfold.operators.near_names import near_pairs
from sheetfold.sources.config import ROLE_MARKERS, RecordSchema


def _unpivot(columns: list[tuple[str, Column]], name: str = "column", value: str = "value") -> Column:
    """Explode (label, value) pairs, one per listed column."""
    return F.explode(F.array(*[F.struct(F.lit(label).alias(name), col.alias(value)) for label, col in columns]))


def _header(schema: RecordSchema, column: str) -> str:
    return next(f.standard for f in schema.fields if f.name == column)


# --- names -----------------------------------------------------------------


def name_spelling_variants(conformed: DataFrame, schema: RecordSchema) -> DataFrame:
    """Cleaned names typed in two or more raw spellings, with the counts.

    Rows are counted by raw spelling first, so each spelling is cleaned once.
    """
    s = schema
    per_raw = clean_names(conformed.groupBy(s.first_col, s.last_col).agg(F.count(F.lit(1)).alias("n")), s)
    per_raw = per_raw.filter(F.col(s.first_col).isNotNull() & F.col(s.last_col).isNotNull())
    return (
        per_raw.groupBy(s.first_col, s.last_col)
        .agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("n").alias("n_rows"))
        .filter(F.col("n_spellings") >= 2)
        .select(F.col(s.first_col).alias("first_name"), F.col(s.last_col).alias("last_name"), "n_spellings", "n_rows")
    )


def namesake_conflicts(clean: DataFrame, schema: RecordSchema) -> DataFrame:
    """Names carried with two or more different birth-date texts."""
    s = schema
    named = clean.filter(F.col(s.first_col).isNotNull() & F.col(s.last_col).isNotNull())
    key = [s.first_col, s.last_col]
    dobs = (
        named.filter(F.col(s.dob_col).isNotNull()).select(*key, s.dob_col).distinct()
        .groupBy(*key).agg(F.sort_array(F.collect_list(s.dob_col)).alias("dobs"))
        .filter(F.size("dobs") >= 2)
    )
    orders = named.filter(F.col(s.id_col).isNotNull()).select(*key, s.id_col).distinct().groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_orders")
    )
    return dobs.join(orders, key, "left").select(
        F.col(s.first_col).alias("first_name"), F.col(s.last_col).alias("last_name"), "dobs",
        F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
    )


def orders_per_person(report: DataFrame, schema: RecordSchema) -> DataFrame:
    s = schema
    return report.groupBy(s.first_col, s.last_col).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(s.column("test-result") if "test-result" in s.by_marker else F.lit(None)).alias("n_with_result"),
        F.count_distinct(s.dob_col).alias("n_dobs"),
    ).select(F.col(s.first_col).alias("first_name"), F.col(s.last_col).alias("last_name"), "n_orders", "n_with_result", "n_dobs")


# --- requests --------------------------------------------------------------


def requests_not_found(requests: DataFrame, search_report: DataFrame, clean: DataFrame, schema: RecordSchema) -> DataFrame:
    """Requests with no report row, and whether their name occurs in the sources at all."""
    s = schema
    found = search_report.select(F.col(s.first_col).alias("first_name"), F.col(s.last_col).alias("last_name"))
    seen = clean.select(F.col(s.first_col).alias("first_name"), F.col(s.last_col).alias("last_name")).join(
        requests, ["first_name", "last_name"], "left_semi"
    ).distinct().withColumn("in_sources", F.lit(True))
    missing = requests.join(found, ["first_name", "last_name"], "left_anti")
    return missing.join(seen, ["first_name", "last_name"], "left").select(
        "first_name", "last_name", F.coalesce("in_sources", F.lit(False)).alias("in_sources")
    )


def request_match_counts(requests: DataFrame, search_report: DataFrame, complete: DataFrame, schema: RecordSchema) -> DataFrame:
    s = schema
    result = s.column("test-result")

    def counts(df: DataFrame, suffix: str) -> DataFrame:
        return df.groupBy(F.col(s.first_col).alias("first_name"), F.col(s.last_col).alias("last_name")).agg(
            F.count(F.lit(1)).alias(f"n_{suffix}"), F.count(result).alias(f"n_results_{suffix}")
        )

    out = requests.join(counts(search_report, "search"), ["first_name", "last_name"], "left").join(
        counts(complete, "complete"), ["first_name", "last_name"], "left"
    )
    return out.select(
        "first_name", "last_name",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_search", "n_complete", "n_results_search", "n_results_complete")],
    )


# --- what the merge drops or fills -----------------------------------------


def dropped_orders(enriched: DataFrame, clean: DataFrame, schema: RecordSchema) -> DataFrame:
    """Merged orders without a full name, which the report drops."""
    s = schema
    f_null, l_null = F.col(s.first_col).isNull(), F.col(s.last_col).isNull()
    dropped = enriched.filter(f_null | l_null).select(
        s.id_col,
        F.when(f_null & l_null, "both").when(f_null, "first").otherwise("last").alias("missing"),
        F.col(s.column("test-result")).alias("result"),
    )
    sheets = clean.filter(F.col(s.id_col).isNotNull()).select(s.id_col, "sheet_id").distinct().groupBy(s.id_col).agg(
        F.count(F.lit(1)).alias("n_sheets")
    )
    return dropped.join(sheets, s.id_col, "left").select(
        F.col(s.id_col).alias("order_id"), "missing", F.coalesce("n_sheets", F.lit(0)).alias("n_sheets"), "result"
    )


def people_without_orders(people: DataFrame, enriched: DataFrame, kept_people: DataFrame, schema: RecordSchema) -> DataFrame:
    s = schema
    key = [s.first_col, s.last_col]
    lonely = people.join(enriched.select(*key), key, "left_anti")
    n_rows = kept_people.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    return lonely.join(n_rows, key, "left").select(
        F.col(s.first_col).alias("first_name"), F.col(s.last_col).alias("last_name"), F.col(s.dob_col).alias("dob"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
    )


def _first_sources(kept: DataFrame, key: list[str], columns: Sequence[int], names: Sequence[str] = ()) -> DataFrame:
    """The row that first fills each column of a merged record.

    ``columns`` are places in ``filled``, which says what a row fills.  ``sources`` lists the
    first rows, each once; ``filled_by`` has for every column the
    place of its row in that list, from 1, or null.  A record comes from few rows, so it stays
    small when it is shuffled.
    """
    first = F.array(*[F.min(F.when(F.get("filled", F.lit(c)), F.col("source"))) for c in columns])
    merged = kept.groupBy(*key).agg(first.alias("_first"), *[first_non_null(c, ["source"]).alias(c) for c in names])
    merged = merged.withColumn("sources", F.array_distinct(F.array_compact("_first")))
    filled_by = F.transform("_first", lambda row: F.array_position("sources", row).cast("int"))
    return merged.select(*key, *names, "sources", filled_by.alias("filled_by"))


def provenance(clean: DataFrame, schema: RecordSchema) -> DataFrame:
    """One row per (order, column) of the report with a value: where it came from."""
    s = schema
    pkey = list(person_key(s))
    # Of all values but the names it only matters whether they are there.
    marked = clean.select(
        "sheet_id", "row_idx", s.id_col, *pkey,
        F.struct(*PATH_PRECEDENCE, "row_idx").alias("source"),
        F.array(*[F.col(c).isNotNull() for c in s.value_names]).alias("filled"),
    )
    places = range(len(s.value_names))
    orders = _first_sources(gather(kept_order_rows(marked, s), [s.id_col]), [s.id_col], places, pkey)
    orders = orders.filter(F.col(s.first_col).isNotNull() & F.col(s.last_col).isNotNull())
    people = _first_sources(kept_person_rows(marked, s), pkey, places)
    people = people.select(*pkey, F.col("sources").alias("_p_sources"), F.col("filled_by").alias("_p_filled_by"))
    entries = []
    for i, c in enumerate(s.value_names):
        own = F.get("filled_by", F.lit(i))
        other = F.get("_p_filled_by", F.lit(i)) if c not in pkey else F.lit(None).cast("int")
        entries.append(
            F.struct(
                F.lit(_header(s, c)).alias("column"),
                F.when(own.isNotNull(), "order").when(other.isNotNull(), "person").alias("via"),
                F.when(own.isNotNull(), F.get("sources", own - 1)).otherwise(F.get("_p_sources", other - 1)).alias("source"),
            )
        )
    return orders.join(people, pkey, "left").select(F.col(s.id_col).alias("order_id"), F.explode(F.array(*entries)).alias("e")).select(
        "order_id", "e.column", "e.via", "e.source.path", "e.source.sheet_idx", "e.source.row_idx"
    )


def order_provenance(clean: DataFrame, schema: RecordSchema) -> DataFrame:
    return provenance(clean, schema).filter(F.col("via").isNotNull())


def enrichment_audit(clean: DataFrame, schema: RecordSchema) -> DataFrame:
    p = provenance(clean, schema)
    return p.groupBy("column").agg(
        F.count(F.when(F.col("via") == "order", 1)).alias("n_from_order"),
        F.count(F.when(F.col("via") == "person", 1)).alias("n_from_person"),
        F.count(F.when(F.col("via").isNull(), 1)).alias("n_null"),
    )


def column_fill_rates(report: DataFrame, schema: RecordSchema) -> DataFrame:
    """Share of filled cells per report column, from one aggregation pass."""
    agg = report.agg(F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(c) for c in schema.names])
    pairs = [(f.standard, F.col(f.name)) for f in schema.fields]
    return agg.select("_n", _unpivot(pairs, value="n_filled").alias("e")).select(
        F.col("e.column").alias("column"),
        F.col("_n").alias("n_rows"),
        F.col("e.n_filled").alias("n_filled"),
        F.when(F.col("_n") > 0, F.col("e.n_filled") / F.col("_n")).otherwise(F.lit(0.0)).alias("fill_rate"),
    )


# --- headers and cells -----------------------------------------------------


def unknown_headers(sheets: DataFrame, rows: DataFrame, schema: RecordSchema) -> DataFrame:
    """Header texts that match no configured spelling, with a hint for near misses."""
    layout = sheet_layout(sheets, schema)
    per_sheet = layout.select("sheet_id", F.explode(F.array_distinct("unknown_headers")).alias("header"))
    counted = per_sheet.join(rows_per_sheet(rows), "sheet_id", "left")
    stats = counted.groupBy("header").agg(
        F.count(F.lit(1)).alias("n_sheets"), F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )
    # Configured spellings folded the same way; on a clash the later line wins,
    # as for exact spellings.
    folded: dict[str, tuple[int, str]] = {}
    for f in schema.fields:
        for spelling in (f.standard, *f.aliases):
            k = spelling.strip().lower()
            if k not in folded or folded[k][0] < f.position:
                folded[k] = (f.position, f.marker)
    pairs = []
    for k, (_, m) in sorted(folded.items()):
        pairs += [F.lit(k), F.lit(m)]
    lookup = F.create_map(*pairs)
    return stats.select(
        "header", "n_sheets", "n_rows", F.try_element_at(lookup, F.lower(strip_whitespace("header"))).alias("near_marker")
    )


def ragged_rows(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows whose cell count differs from their sheet's header count."""
    joined = rows.join(sheets.select("sheet_id", F.size("headers").alias("n_headers")), "sheet_id")
    n_cells = F.size("cells")
    return joined.filter(n_cells != F.col("n_headers")).select(
        "sheet_id", "row_idx", n_cells.cast("int").alias("n_cells"), F.col("n_headers").cast("int").alias("n_headers"),
        F.when(n_cells > F.col("n_headers"), F.slice("cells", F.col("n_headers") + 1, n_cells - F.col("n_headers")))
        .otherwise(F.array().cast("array<string>")).alias("extra_values"),
    )


def null_token_counts(sheets: DataFrame, rows: DataFrame, schema: RecordSchema) -> DataFrame:
    """How often each null token stood in each standard column of usable sheets."""
    pairs = [(f.standard, cell) for f, cell in zip(schema.fields, placed_cells(schema))]
    return (
        positioned_rows(rows, sheets, schema).select(_unpivot(pairs, value="token").alias("e"))
        .filter(F.col("e.token").isin(*NULL_TOKENS))
        .groupBy("e.column", "e.token").agg(F.count(F.lit(1)).alias("n"))
        .select("column", "token", "n")
    )


def duplicate_rows_in_sheet(rows: DataFrame) -> DataFrame:
    """Groups of rows with equal cell lists inside one sheet.

    Hashes tell first which rows can have a copy, so that whole rows are grouped only
    for those, and no task holds a table of all its rows.
    """
    hashed = rows.withColumn("_hash", F.xxhash64("sheet_id", "cells"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n >= 2").select("_hash")
    return (
        hashed.join(repeated, "_hash", "left_semi").groupBy("sheet_id", "cells")
        .agg(F.min("row_idx").alias("first_row_idx"), F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") >= 2)
        .select("sheet_id", "first_row_idx", "n_copies", "cells")
    )


def same_sheet_conflicts(clean: DataFrame, schema: RecordSchema) -> DataFrame:
    """Order IDs repeated in one sheet where a later row disagrees with the first.

    One aggregation per (sheet, order ID), partial on the map side: per column
    the first row's value, the smallest and largest non-null value and the
    non-null count.  A later row differs exactly when the first value is null
    and some value is non-null, or when the first value is non-null and the
    smallest or largest non-null value is another text.
    """
    s = schema
    cols = s.value_names
    rows = clean.filter(F.col(s.id_col).isNotNull())
    aggs = [F.min("row_idx").alias("kept_row_idx"), F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        aggs += [
            F.min_by(F.col(c), F.col("row_idx")).alias(f"_f{i}"),
            F.min(c).alias(f"_lo{i}"),
            F.max(c).alias(f"_hi{i}"),
            F.count(c).alias(f"_n{i}"),
        ]
    grouped = rows.groupBy("sheet_id", s.id_col).agg(*aggs).filter(F.col("n_rows") >= 2)

    def differs(i: int) -> Column:
        first = F.col(f"_f{i}")
        return F.when(first.isNull(), F.col(f"_n{i}") > 0).otherwise(
            (F.col(f"_lo{i}") != first) | (F.col(f"_hi{i}") != first)
        )

    columns = F.filter(
        F.array(*[F.when(differs(i), F.lit(_header(s, c))) for i, c in enumerate(cols)]), lambda x: x.isNotNull()
    )
    return grouped.select(
        "sheet_id", F.col(s.id_col).alias("order_id"), "kept_row_idx", "n_rows", columns.alias("columns")
    ).filter(F.size("columns") > 0)


def order_conflicts(clean: DataFrame, schema: RecordSchema, precedence=PATH_PRECEDENCE) -> DataFrame:
    """Order fields where sheets disagree: the kept value and the ignored ones.

    Rows are shuffled whole, and only then taken apart into values that each need their place.
    """
    s = schema
    kept = gather(kept_order_rows(clean, s), [s.id_col])
    pairs = [(_header(s, c), F.col(c)) for c in s.value_names]
    long = kept.select(s.id_col, *precedence, _unpivot(pairs).alias("e")).filter(F.col("e.value").isNotNull())
    per_value = long.groupBy(s.id_col, "e.column", "e.value").agg(F.min(F.struct(*precedence)).alias("first_seen"))
    grouped = per_value.groupBy(s.id_col, "column").agg(
        F.min_by("value", "first_seen").alias("kept_value"),
        F.sort_array(F.collect_list("value")).alias("_values"),
    )
    return grouped.filter(F.size("_values") >= 2).select(
        F.col(s.id_col).alias("order_id"), "column", "kept_value",
        F.filter("_values", lambda v: v != F.col("kept_value")).alias("other_values"),
    )


def order_id_variants(conformed: DataFrame, schema: RecordSchema) -> DataFrame:
    s = schema
    ids = conformed.filter(F.col(s.id_col).isNotNull()).select(F.col(s.id_col).alias("raw")).distinct()
    grouped = ids.groupBy(F.upper(strip_whitespace("raw")).alias("canonical")).agg(
        F.sort_array(F.collect_list("raw")).alias("variants")
    )
    return grouped.filter(F.size("variants") >= 2).select("canonical", "variants", F.size("variants").cast("int").alias("n_variants"))


# --- files -----------------------------------------------------------------


def _files(sheets: DataFrame) -> DataFrame:
    return sheets.groupBy("path").agg(F.min("modified_at").alias("modified_at"), F.min("arrived_at").alias("arrived_at"))


def sheet_catalog(sheets: DataFrame, rows: DataFrame, schema: RecordSchema) -> DataFrame:
    layout = sheet_layout(sheets, schema).select("sheet_id", "path", "status", "modified_at", "arrived_at")
    per_sheet = layout.join(rows_per_sheet(rows), "sheet_id", "left").fillna(0, subset=["n_rows"])
    valid = F.col("status") == "valid"
    return per_sheet.groupBy("path").agg(
        F.count(F.lit(1)).cast("int").alias("n_sheets"),
        F.count(F.when(valid, 1)).cast("int").alias("n_valid"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(valid, F.col("n_rows"))), F.lit(0)).cast("bigint").alias("n_valid_rows"),
        F.min("modified_at").alias("modified_at"),
        F.min("arrived_at").alias("arrived_at"),
    ).withColumn("late", F.col("arrived_at") > F.col("modified_at") + F.expr("INTERVAL 24 HOURS"))


def file_contribution(clean: DataFrame, report: DataFrame, schema: RecordSchema) -> DataFrame:
    s = schema
    orders = kept_order_rows(clean, s).select("path", s.id_col)
    people = kept_person_rows(clean, s).select("path")
    in_report = report.select(s.id_col).withColumn("_in", F.lit(True))
    per_order = orders.groupBy("path", s.id_col).agg(F.count(F.lit(1)).alias("_n")).join(in_report, s.id_col, "left")
    order_stats = per_order.groupBy("path").agg(
        F.sum("_n").alias("n_order_rows"), F.count(F.lit(1)).alias("n_orders"), F.count("_in").alias("n_in_report")
    )
    person_stats = people.groupBy("path").agg(F.count(F.lit(1)).alias("n_person_rows"))
    out = order_stats.join(person_stats, "path", "full_outer")
    return out.select(
        "path",
        F.coalesce("n_order_rows", F.lit(0)).cast("bigint").alias("n_order_rows"),
        F.coalesce("n_person_rows", F.lit(0)).cast("bigint").alias("n_person_rows"),
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("n_in_report", F.lit(0)).cast("bigint").alias("n_in_report"),
    )


def late_files(sheets: DataFrame) -> DataFrame:
    """Files that arrived more than a day after they were written, and who overtook them."""
    files = _files(sheets)
    late = files.filter(F.col("arrived_at") > F.col("modified_at") + F.expr("INTERVAL 24 HOURS"))
    delay = (F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("modified_at"))) / F.lit(3600.0 * 1e6)
    return late.join(overtaken(files, late), "path", "left").select(
        "path", "modified_at", "arrived_at", delay.alias("delay_hours"),
        F.coalesce("n_overtaken", F.lit(0)).cast("bigint").alias("n_overtaken"),
    )


def overtaken(files: DataFrame, late: DataFrame) -> DataFrame:
    """(path, n_overtaken) for ``late`` files: how many files were written later and arrived earlier.

    Both times are cut into about as many slots as the square root of the files,
    with equally many files each.  Whole slots are counted with running sums over
    the grid of both times; single files are compared only within the late file's
    own two slots.
    """
    spark = files.sparkSession
    written, arrived = F.unix_micros("modified_at"), F.unix_micros("arrived_at")
    k = min(4096, max(2, math.isqrt(files.count())))
    shares = [i / k for i in range(1, k)]
    cuts = files.agg(F.percentile_approx(written, shares, 10 * k).alias("w"), F.percentile_approx(arrived, shares, 10 * k).alias("a")).first()

    def slot(times: Column, bounds: list[int] | None) -> Column:
        bounds = np.array(bounds or [], dtype="int64")

        def find(batch: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(bounds, batch.to_numpy()))

        return F.pandas_udf(find, "long")(times)

    def placed(df: DataFrame) -> DataFrame:
        timed = df.select("path", written.alias("w"), arrived.alias("a")).dropna()
        return timed.select("*", slot(F.col("w"), cuts.w).alias("ws"), slot(F.col("a"), cuts.a).alias("as"))

    slow, others = placed(late), placed(files).groupBy("w", "a", "ws", "as").agg(F.count("*").alias("n"))
    grid = spark.range(k * k).select(F.expr(f"id div {k}").alias("ws"), F.expr(f"id % {k}").alias("as"))
    cells = grid.join(others.groupBy("ws", "as").agg(F.sum("n").alias("n")), ["ws", "as"], "left").fillna(0, ["n"])
    before = (Window.unboundedPreceding, -1)
    earlier = cells.withColumn("n", F.sum("n").over(Window.partitionBy("ws").orderBy("as").rowsBetween(*before)))
    whole = earlier.withColumn("n", F.sum("n").over(Window.partitionBy("as").orderBy(F.desc("ws")).rowsBetween(*before)))

    o = others.select(*[F.col(c).alias(f"o_{c}") for c in ("w", "a", "ws", "as")], "n")
    passed = (F.col("o_w") > F.col("w")) & (F.col("o_a") < F.col("a"))
    same_written = slow.join(o, F.col("ws") == F.col("o_ws")).filter(passed)
    same_arrived = slow.join(o, F.col("as") == F.col("o_as")).filter(passed & (F.col("o_ws") > F.col("ws")))
    parts = [df.groupBy("path").agg(F.sum("n").alias("n")) for df in (same_written, same_arrived)]
    counts = slow.join(whole, ["ws", "as"]).select("path", "n").unionByName(parts[0]).unionByName(parts[1])
    return counts.groupBy("path").agg(F.sum("n").alias("n_overtaken"))


# --- configuration ---------------------------------------------------------


def schema_config_issues(schema_table: DataFrame) -> DataFrame:
    """Missing role markers, markers on two lines, spellings claimed by two lines."""
    spark = schema_table.sparkSession
    markers = schema_table.select("marker")
    roles = spark.createDataFrame([(m,) for m in ROLE_MARKERS], "marker string")
    missing = roles.join(markers, "marker", "left_anti").select(
        F.lit("missing_role").alias("kind"), F.col("marker").alias("subject"), F.lit(None).cast("string").alias("marker")
    )
    repeated = markers.groupBy("marker").count().filter("count > 1").select(
        F.lit("repeated_marker").alias("kind"), F.col("marker").alias("subject"), F.col("marker")
    )
    spellings = schema_table.select(
        "position", "marker", F.explode(F.array_distinct(F.concat(F.array("standard"), "aliases"))).alias("alias")
    )
    shared = spellings.groupBy("alias").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("marker", "position").alias("marker")
    ).filter("n > 1").select(F.lit("shared_spelling").alias("kind"), F.col("alias").alias("subject"), "marker")
    return missing.unionByName(repeated).unionByName(shared)


# --- sketches ---------------------------------------------------------------


def approx_distinct_people(clean: DataFrame, schema: RecordSchema, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cleaned names per site, with exact row counts."""
    s = schema
    named = clean.filter(F.col(s.first_col).isNotNull() & F.col(s.last_col).isNotNull())
    return named.groupBy(F.col(s.column("location")).alias("Site")).agg(
        F.approx_count_distinct(F.struct(s.first_col, s.last_col), rsd).cast("double").alias("est_people"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_distinct_orders_per_file(conformed: DataFrame, schema: RecordSchema, rsd: float = 0.01) -> DataFrame:
    s = schema
    return conformed.filter(F.col(s.id_col).isNotNull()).groupBy("path").agg(
        F.approx_count_distinct(s.id_col, rsd).cast("double").alias("est_orders"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_top_names(clean: DataFrame, schema: RecordSchema, k: int = 20, min_share: float = 0.01) -> DataFrame:
    """The most frequent cleaned names, each above ``min_share`` of the named rows.

    Counting is a partial aggregation, so a placeholder name on a large share
    of rows is summed per task before the shuffle; only names above the share
    survive, at most ``k`` of them.
    """
    s = schema
    named = clean.filter(F.col(s.first_col).isNotNull() & F.col(s.last_col).isNotNull())
    counts = named.groupBy(s.first_col, s.last_col).agg(F.count(F.lit(1)).alias("est_rows"))
    total = named.count()
    heavy = counts.filter(F.col("est_rows") >= F.lit(total * min_share))
    return heavy.orderBy(F.desc("est_rows"), s.first_col, s.last_col).limit(k).select(
        F.col(s.first_col).alias("first_name"), F.col(s.last_col).alias("last_name"), "est_rows"
    )


# --- duplicate uploads -------------------------------------------------------


def _digest(*cols: Column) -> list[Column]:
    """Two independent hashes of the same content (64 + 32 bits)."""
    return [F.xxhash64(*cols), F.hash(*cols).cast("bigint")]


def _positional(c: Column) -> Column:
    """Array elements paired with their positions, so a null keeps its place in the hash."""
    return F.transform(c, lambda x, i: F.struct(i, x))


def duplicate_uploads(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Workbooks whose content equals an earlier upload's, with that original.

    Content is the set of sheets (position, name, header row) and their rows
    (position, cells), nulls equal.  Each file gets an order-free fingerprint
    (XOR of per-sheet and per-row hashes, plus counts); files sharing one are
    then compared cell by cell against the group's original, which is the
    earliest arrival (ties to the lower path).  Only (copy, original) pairs
    are formed, never all pairs of a group.
    """
    sheet_part = sheets.select(
        "sheet_id", "path", "sheet_idx", "sheet_name", "headers", "arrived_at",
        *[d.alias(f"s{i}") for i, d in enumerate(_digest(F.col("sheet_idx"), F.col("sheet_name"), _positional(F.col("headers")), F.size("headers")))],
    )
    row_part = rows.join(sheets.select("sheet_id", "path", "sheet_idx"), "sheet_id").select(
        "path", *[d.alias(f"r{i}") for i, d in enumerate(_digest(F.col("sheet_idx"), F.col("row_idx"), _positional(F.col("cells")), F.size("cells")))]
    )
    per_file_sheets = sheet_part.groupBy("path").agg(
        F.bit_xor("s0").alias("s0"), F.bit_xor("s1").alias("s1"), F.count(F.lit(1)).alias("n_sheets"),
        F.min("arrived_at").alias("arrived_at"),
    )
    per_file_rows = row_part.groupBy("path").agg(
        F.bit_xor("r0").alias("r0"), F.bit_xor("r1").alias("r1"), F.count(F.lit(1)).alias("n_rows")
    )
    files = per_file_sheets.join(per_file_rows, "path", "left").fillna(0, subset=["r0", "r1", "n_rows"])
    fp = ["s0", "s1", "r0", "r1", "n_sheets", "n_rows"]
    originals = files.groupBy(*fp).agg(
        F.min(F.struct("arrived_at", "path")).alias("o"), F.count(F.lit(1)).alias("n")
    ).filter("n > 1").select(*fp, F.col("o.path").alias("original_path"))
    pairs = files.join(originals, fp).filter(F.col("path") != F.col("original_path")).select("path", "original_path")

    # Exact check of every candidate against its original.
    sheet_rows = rows.join(sheets.select("sheet_id", "path", "sheet_idx"), "sheet_id").select("path", "sheet_idx", "row_idx", "cells")
    copy_rows = sheet_rows.join(pairs, "path")
    orig_rows = sheet_rows.select(
        F.col("path").alias("original_path"), "sheet_idx", "row_idx", F.col("cells").alias("o_cells")
    )
    row_mismatch = copy_rows.join(orig_rows, ["original_path", "sheet_idx", "row_idx"], "left").filter(
        ~F.col("cells").eqNullSafe(F.col("o_cells"))
    ).select("path")
    copy_sheets = sheets.select("path", "sheet_idx", "sheet_name", "headers").join(pairs, "path")
    orig_sheets = sheets.select(
        F.col("path").alias("original_path"), "sheet_idx", F.col("sheet_name").alias("o_name"), F.col("headers").alias("o_headers")
    )
    sheet_mismatch = copy_sheets.join(orig_sheets, ["original_path", "sheet_idx"], "left").filter(
        ~(F.col("sheet_name").eqNullSafe(F.col("o_name")) & F.col("headers").eqNullSafe(F.col("o_headers")))
    ).select("path")
    return pairs.join(row_mismatch.unionByName(sheet_mismatch), "path", "left_anti")


# --- header suggestions ------------------------------------------------------


def value_shape(c: Column) -> Column:
    """Coarse shape of a cell text: digits as 9, letters as a, runs collapsed."""
    s = F.regexp_replace(F.regexp_replace(c, r"[0-9]", "9"), r"\p{L}", "a")
    return F.regexp_replace(s, r"(.)\1+", "$1")


def suggest_header_aliases(sheets: DataFrame, rows: DataFrame, schema: RecordSchema, min_score: float = 0.5) -> DataFrame:
    """For each unknown header, the configured column whose cells look most like its cells.

    Cells under mapped headers give each column a distribution of value
    shapes and a set of frequent values; an unknown header's cells are
    scored against every column by histogram intersection of shapes and by
    the share of its values seen under that column.  Headers that differ
    from a configured spelling only in case or padding are flagged too.
    The output ranks (header, marker) suggestions with their evidence.
    """
    entries = F.transform(
        F.col("headers"),
        lambda h, i: F.struct(i.alias("col_idx"), h.alias("header")),
    )
    lookup = []
    for alias, marker in schema.aliases:
        lookup += [F.lit(alias), F.lit(marker)]
    amap = F.create_map(*lookup)
    cols = sheets.select("sheet_id", F.explode(entries).alias("e")).select(
        "sheet_id", "e.col_idx", "e.header", F.try_element_at(amap, F.col("e.header")).alias("marker")
    ).filter(F.col("header").isNotNull())
    cells = rows.select("sheet_id", F.posexplode("cells").alias("col_idx", "value")).filter(
        F.col("value").isNotNull() & (strip_whitespace("value") != "")
    )
    typed = cells.join(cols, ["sheet_id", "col_idx"])
    shapes = typed.select("header", "marker", "value", value_shape(F.col("value")).alias("shape"))

    known = shapes.filter(F.col("marker").isNotNull())
    unknown = shapes.filter(F.col("marker").isNull())
    known_shapes = known.groupBy("marker", "shape").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "p", F.col("n") / F.sum("n").over(Window.partitionBy("marker"))
    )
    unknown_shapes = unknown.groupBy("header", "shape").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "q", F.col("n") / F.sum("n").over(Window.partitionBy("header"))
    )
    shape_score = unknown_shapes.join(known_shapes.select("marker", "shape", "p"), "shape").groupBy("header", "marker").agg(
        F.sum(F.least("p", "q")).alias("shape_score")
    )
    known_values = known.select("marker", "value").distinct()
    unknown_values = unknown.groupBy("header", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = unknown_values.groupBy("header").agg(F.sum("n").alias("n_cells"))
    value_score = (
        unknown_values.join(known_values, "value")
        .groupBy("header", "marker").agg(F.sum("n").alias("n_seen"))
        .join(totals, "header")
        .select("header", "marker", (F.col("n_seen") / F.col("n_cells")).alias("value_score"))
    )
    scored = shape_score.join(value_score, ["header", "marker"], "full_outer").fillna(0.0).join(totals, "header")
    score = F.greatest("shape_score", "value_score")
    best = Window.partitionBy("header").orderBy(score.desc(), F.col("marker"))
    near = F.lower(strip_whitespace("header"))
    folded = []
    for alias, marker in schema.aliases:
        folded += [F.lit(alias.strip().lower()), F.lit(marker)]
    near_marker = F.try_element_at(F.create_map(*folded), near)
    return (
        scored.withColumn("score", score)
        .withColumn("rank", F.row_number().over(best))
        .filter((F.col("rank") == 1) & (F.col("score") >= min_score))
        .select(
            "header", F.col("marker").alias("suggested_marker"), "score", "shape_score", "value_score",
            F.col("n_cells").cast("bigint").alias("n_cells"), near_marker.alias("near_marker"),
        )
    )


# --- operational lists ------------------------------------------------------


def quarantine_sheets(sheets: DataFrame, schema: RecordSchema) -> DataFrame:
    """Every sheet kept out of the merge, with its file, tab, reason and header row."""
    return sheet_layout(sheets, schema).filter(F.col("status") != "valid").select(
        "sheet_id", "path", "sheet_idx", "sheet_name", F.col("status").alias("reason"), "headers"
    )


def results_by_site(report: DataFrame, schema: RecordSchema) -> DataFrame:
    """Report orders per collection site and result text, as typed (null result counted apart)."""
    s = schema
    return report.groupBy(
        F.col(s.column("location")).alias("site"), F.col(s.column("test-result")).alias("result")
    ).agg(F.count(F.lit(1)).alias("n_orders"))


def person_directory(people: DataFrame, report: DataFrame, clean: DataFrame, schema: RecordSchema) -> DataFrame:
    """Every merged person with their report orders, birth-date variants and contacts.

    Shows, before the person key is widened, which people merge namesakes
    (``n_dobs`` above one) and how many report orders borrow their details.
    """
    s = schema
    key = [s.first_col, s.last_col]
    orders = report.groupBy(*key).agg(F.count(F.lit(1)).alias("n_report_orders"))
    named = clean.filter(F.col(s.first_col).isNotNull() & F.col(s.last_col).isNotNull())
    dobs = named.filter(F.col(s.dob_col).isNotNull()).select(*key, s.dob_col).distinct().groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_dobs")
    )
    return (
        people.select(*key, s.dob_col, s.column("phone"), s.column("email"))
        .join(orders, key, "left")
        .join(dobs, key, "left")
        .select(
            F.col(s.first_col).alias("first_name"), F.col(s.last_col).alias("last_name"),
            F.col(s.dob_col).alias("dob"), F.col(s.column("phone")).alias("phone"), F.col(s.column("email")).alias("email"),
            F.coalesce("n_report_orders", F.lit(0)).alias("n_report_orders"), F.coalesce("n_dobs", F.lit(0)).alias("n_dobs"),
        )
    )


def suggest_requested_names(requests: DataFrame, clean: DataFrame, schema: RecordSchema) -> DataFrame:
    """For requested people whom no source row names, the nearest names that do occur.

    Names compare as 'first last' without case, and a request also as 'last first',
    at most two edits away.  A request gets all names at its own smallest
    distance; ``n_rows`` says how many source rows carry a name.
    """
    s = schema
    names = clean.select(F.col(s.first_col).alias("first_name"), F.col(s.last_col).alias("last_name")).dropna()
    known = names.groupBy("first_name", "last_name").agg(F.count(F.lit(1)).alias("n_rows"))
    missing = requests.join(known, ["first_name", "last_name"], "left_anti")

    def joined(*columns: str) -> Column:
        return F.lower(F.concat_ws(" ", *columns))

    asked = missing.select("first_name", "last_name", F.explode(F.array(joined("first_name", "last_name"), joined("last_name", "first_name"))).alias("text"))
    known = known.select(F.col("first_name").alias("suggested_first_name"), F.col("last_name").alias("suggested_last_name"), "n_rows", joined("first_name", "last_name").alias("near"))
    near = near_pairs(asked.select("text").distinct(), known.select("near").distinct())
    key = ["first_name", "last_name"]
    found = asked.join(near, "text").groupBy(*key, "near").agg(F.min("distance").alias("distance"))
    least = F.min("distance").over(Window.partitionBy(*key))
    found = found.withColumn("least", least).filter(F.col("distance") == F.col("least"))
    return found.join(known, "near").select(*key, "suggested_first_name", "suggested_last_name", "distance", "n_rows")
