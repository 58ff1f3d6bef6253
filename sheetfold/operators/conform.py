"""Conform raw sheets to the standard record.

A sheet's header row decides which cell of each data row holds which standard
column.  The header work runs per sheet with higher-order functions over the
header array and a lookup literal built from the configuration (bounded by
the number of configured spellings), so it needs no shuffle and no join.
Data rows then take their 25 columns by position with one join to the
per-sheet layout.  A sheet's positions travel as one array, so that the layouts of
many sheets are still small enough to send to every task, and no row is shuffled.

Header matching is exact: case and padding count.  An exactly repeated
header keeps its leftmost column; two different spellings of one column in
one sheet make the sheet a conflict, which is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.functions.text import clean_name, null_tokens_in_array
from sheetfold.sources.config import IDENTITY_MARKERS, RecordSchema

SHEET_PROVENANCE = ("path", "sheet_idx", "arrived_at")
# Layouts are sent to every task up to this many sheets (100 to 200 bytes each); more are joined by a shuffle.
BROADCAST_SHEETS = 3_000_000


def _alias_lookup(schema: RecordSchema) -> Column:
    pairs = []
    for alias, marker in schema.aliases:
        pairs += [F.lit(alias), F.lit(marker)]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")


def header_entries(schema: RecordSchema, headers: str = "headers") -> Column:
    """Array of (col_idx, header, marker) for a sheet's header row."""
    lookup = _alias_lookup(schema)
    return F.transform(
        F.col(headers),
        lambda h, i: F.struct(i.alias("col_idx"), h.alias("header"), F.try_element_at(lookup, h).alias("marker")),
    )


def rename_aliases(sheets: DataFrame, schema: RecordSchema) -> DataFrame:
    """One row per header cell: its position and the marker it maps to, or null."""
    return sheets.select("sheet_id", F.explode(header_entries(schema)).alias("h")).select(
        "sheet_id", "h.col_idx", "h.header", "h.marker"
    )


def _marker_position(entries: Column, marker: str) -> Column:
    p = F.array_position(F.transform(entries, lambda x: x["marker"]), F.lit(marker))
    return F.when(p > 0, (p - 1).cast("int"))


def _mapped(entries: Column) -> Column:
    return F.filter(entries, lambda x: x["marker"].isNotNull())


def sheet_layout(sheets: DataFrame, schema: RecordSchema) -> DataFrame:
    """Per sheet: identity, conflict, status, unknown headers, and one position per column.

    ``pos_<column>`` is the 0-based position of the leftmost header mapping to
    that column, or null.  ``status`` is 'empty', 'no_identity', 'conflict' or
    'valid', checked in that order.
    """
    entries = header_entries(schema)
    has_identity = F.exists("_e", lambda x: F.coalesce(x["marker"].isin(*IDENTITY_MARKERS), F.lit(False)))
    n_pairs = F.size(F.array_distinct(F.transform(_mapped(F.col("_e")), lambda x: F.struct(x["marker"], x["header"]))))
    n_markers = F.size(F.array_distinct(F.transform(_mapped(F.col("_e")), lambda x: x["marker"])))
    conflict = n_pairs > n_markers
    status = (
        F.when(F.size("headers") == 0, "empty")
        .when(~has_identity, "no_identity")
        .when(conflict, "conflict")
        .otherwise("valid")
    )
    unknown = F.transform(
        F.filter("_e", lambda x: x["header"].isNotNull() & x["marker"].isNull()), lambda x: x["header"]
    )
    return (
        sheets.withColumn("_e", entries)
        .select(
            *sheets.columns,
            has_identity.alias("identity"),
            conflict.alias("conflict"),
            status.alias("status"),
            unknown.alias("unknown_headers"),
            *[_marker_position(F.col("_e"), f.marker).alias(f"pos_{f.name}") for f in schema.fields],
        )
    )


def skip_invalid_sheets(sheets: DataFrame, schema: RecordSchema) -> DataFrame:
    """A sheet is valid when some header maps to the order ID or a name column."""
    return sheet_layout(sheets, schema).select("sheet_id", F.col("identity").alias("valid"))


def header_conflicts(sheets: DataFrame, schema: RecordSchema) -> DataFrame:
    """Valid sheets holding two different spellings of one column, per (sheet, marker).

    ``headers`` lists the distinct spellings in position order.  These sheets
    are the quarantine of the conform step.
    """
    layout = sheet_layout(sheets, schema).filter("identity AND conflict")
    entries = header_entries(schema)
    markers = F.array_distinct(F.transform(F.filter("_e", lambda x: x["marker"].isNotNull()), lambda x: x["marker"]))
    per_marker = F.transform(
        markers,
        lambda m: F.struct(
            m.alias("marker"),
            F.array_distinct(F.transform(F.filter("_e", lambda x: x["marker"] == m), lambda x: x["header"])).alias(
                "headers"
            ),
        ),
    )
    return (
        layout.withColumn("_e", entries)
        .select("sheet_id", "path", "sheet_idx", "sheet_name", F.explode(per_marker).alias("c"))
        .filter(F.size("c.headers") > 1)
        .select("sheet_id", "path", "sheet_idx", "sheet_name", "c.marker", "c.headers")
    )


def rows_per_sheet(rows: DataFrame) -> DataFrame:
    """Row count per sheet; partial aggregation keeps the shuffle to one row per sheet and task."""
    return rows.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("n_rows"))


def validate_sheets(sheets: DataFrame, rows: DataFrame, schema: RecordSchema) -> DataFrame:
    """Status of every sheet, its row count and its unmapped headers."""
    layout = sheet_layout(sheets, schema)
    return (
        layout.join(rows_per_sheet(rows), "sheet_id", "left")
        .select(
            "sheet_id", "path", "sheet_idx", "status",
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "unknown_headers",
        )
    )


def usable_layout(sheets: DataFrame, schema: RecordSchema) -> DataFrame:
    """Layouts of the sheets that feed the merge: valid and not quarantined."""
    return sheet_layout(sheets, schema).filter(F.col("status") == "valid")


def positioned_rows(rows: DataFrame, sheets: DataFrame, schema: RecordSchema, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of usable sheets with ``positions``: where each standard column stands in ``cells``, or null."""
    positions = F.array(*[F.col(f"pos_{f.name}").cast("smallint") for f in schema.fields]).alias("positions")
    layout = usable_layout(sheets, schema).select("sheet_id", *keep, positions)
    # Spark's own limit for a broadcast is soon passed, and then every row is shuffled and sorted by its sheet.
    few = not sheets.isStreaming and sheets.count() <= BROADCAST_SHEETS
    return rows.join(F.broadcast(layout) if few else layout, "sheet_id")


def placed_cells(schema: RecordSchema) -> list[Column]:
    """The standard columns of ``positioned_rows``, named and in configuration order."""
    return [F.get("cells", F.get("positions", F.lit(i))).alias(f.name) for i, f in enumerate(schema.fields)]


def prune_unknown_columns(sheets: DataFrame, rows: DataFrame, schema: RecordSchema) -> DataFrame:
    """Rows of usable sheets as a map from marker to raw cell text (before null tokens)."""
    joined = positioned_rows(rows, sheets, schema)
    entries = F.array(
        *[
            F.struct(F.lit(f.marker).alias("k"), F.get("positions", F.lit(i)).alias("p"))
            for i, f in enumerate(schema.fields)
        ]
    )
    present = F.filter(entries, lambda e: e["p"].isNotNull())
    cells = F.map_from_entries(F.transform(present, lambda e: F.struct(e["k"], F.get(F.col("cells"), e["p"]))))
    return joined.select("sheet_id", "row_idx", cells.alias("cells"))


def null_sentinels(rows: DataFrame) -> DataFrame:
    """Every cell equal to a null token becomes null; cell count and order are kept.

    Null tokens are looked for here and not once for each standard column: the code
    that Spark generates for a row would get too long for the JVM to compile, and run
    several times slower.
    """
    return rows.select("sheet_id", "row_idx", null_tokens_in_array("cells").alias("cells"))


def pad_missing_columns(sheets: DataFrame, rows: DataFrame, schema: RecordSchema) -> DataFrame:
    """Every row of a usable sheet with all standard columns; absent ones are null."""
    joined = positioned_rows(null_sentinels(rows), sheets, schema)
    return joined.select("sheet_id", "row_idx", *placed_cells(schema))


def drop_anonymous_rows(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Drop rows with neither an order ID nor any name (tested before cleaning)."""
    return df.filter(F.coalesce(schema.id_col, schema.first_col, schema.last_col).isNotNull())


def conform_sheets(
    sheets: DataFrame, rows: DataFrame, schema: RecordSchema, provenance: tuple[str, ...] = SHEET_PROVENANCE
) -> DataFrame:
    """Staged rows in standard form with provenance, anonymous rows dropped.

    Invalid and quarantined sheets give no rows; names and IDs are not yet
    cleaned.
    """
    joined = positioned_rows(null_sentinels(rows), sheets, schema, provenance)
    padded = joined.select("sheet_id", "row_idx", *provenance, *placed_cells(schema))
    return drop_anonymous_rows(padded, schema)


def clean_names(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Strip and capitalize both name columns; blank names become null.

    Every other column, the order ID included, is unchanged.
    """
    return df.withColumns({schema.first_col: clean_name(schema.first_col), schema.last_col: clean_name(schema.last_col)})


def split_by_key(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Route rows to 'order' when they have an order ID, else to 'person'."""
    return df.select(
        "sheet_id", "row_idx",
        F.when(F.col(schema.id_col).isNotNull(), "order").otherwise("person").alias("branch"),
        schema.id_col, schema.first_col, schema.last_col,
    )


def project_standard(df: DataFrame, schema: RecordSchema, lead: tuple[str, ...] = ("sheet_id", "row_idx")) -> DataFrame:
    """The lead columns, then exactly the standard columns in configuration order."""
    return df.select(*lead, *schema.names)


def union_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows of several sources in one relation, each tagged with its source name.

    Columns missing on one side are null; rows are neither deduplicated nor
    merged.  A later merge takes precedence from (source, path, sheet_idx,
    row_idx), so list the sources in the order they should win.
    """
    out = None
    for name, df in sources.items():
        tagged = df.select(F.lit(name).alias("source"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
