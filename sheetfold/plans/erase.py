"""Erase people from the source rows, wherever in a sheet their names stand.

Headers don't decide, so sheets that never reach the merge are covered.  Rows are
found by joins with the request list, of which no part is held by a single task;
Spark broadcasts it when it is small, and then no row is shuffled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.functions.text import clean_name, full_name_key, null_if_token, strip_whitespace
from sheetfold.operators.conform import rename_aliases
from sheetfold.plans.consolidate import stage
from sheetfold.sources.config import RECORD_KEY, RecordSchema

ROW = ["sheet_id", "row_idx"]


def rows_naming(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Keys of rows in which one cell is a requested first name and another the last name of that request."""
    pairs = requests.select("first_name", "last_name")
    asked = pairs.select(F.col("first_name").alias("name")).union(pairs.select("last_name")).distinct()
    # Cleaning a cell that stands in a row of its own is compiled code; inside an array it is several times slower.
    cells = rows.select(*ROW, F.posexplode("cells").alias("at", "cell")).select(*ROW, "at", clean_name(null_if_token("cell")).alias("name"))
    named = cells.join(asked, "name", "left_semi").groupBy(*ROW).agg(F.collect_set(F.struct("at", "name")).alias("names"))
    two = named.filter(F.size("names") > 1).select(*ROW, "names", F.explode("names").alias("first"))
    two = two.select(*ROW, "first", F.explode("names").alias("last")).filter("first.at <> last.at")
    found = two.select(*ROW, F.col("first.name").alias("first_name"), F.col("last.name").alias("last_name"))
    return found.join(pairs, ["first_name", "last_name"], "left_semi").select(*ROW).distinct()


def order_ids(sheets: DataFrame, rows: DataFrame, schema: RecordSchema) -> DataFrame:
    """(sheet_id, row_idx, id) for every order ID of a row, without case and outer white space."""
    columns = rename_aliases(sheets, schema).filter(F.col("marker") == RECORD_KEY).select("sheet_id", "col_idx")
    ids = F.nullif(F.lower(strip_whitespace(null_if_token(F.get("cells", F.col("col_idx"))))), F.lit(""))
    return rows.join(columns, "sheet_id").select(*ROW, ids.alias("id")).filter("id is not null")


def without_full_names(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Cells that hold just a requested 'first last' become null."""
    wanted = requests.select(F.lower(full_name_key("first_name", "last_name")).alias("text")).distinct()
    cells = rows.select(*ROW, F.posexplode("cells").alias("at", "cell")).select(*ROW, "at", F.lower(strip_whitespace("cell")).alias("text"))
    # A row has few cells, so its list of places is short; rows may be repeated whole.
    found = cells.join(wanted, "text", "left_semi").groupBy(*ROW).agg(F.collect_set("at").alias("places"))
    blanked = F.transform("cells", lambda c, i: F.when(~F.array_contains("places", i), c))
    return rows.join(found, ROW, "left").select(*ROW, F.when(F.col("places").isNull(), F.col("cells")).otherwise(blanked).alias("cells"))


def erase_people(sheets: DataFrame, rows: DataFrame, requests: DataFrame, schema: RecordSchema, out_dir: str) -> DataFrame:
    """Write and return all rows but those about the requested people; the source stays as it is.

    Rows that share an order ID with a row naming a requested person go too, but
    not the rows that share another ID with those.  ``erased`` lists what went by
    path, sheet and row, without values.
    """
    named = stage(rows_naming(rows, requests), os.path.join(out_dir, "named"))
    ids = order_ids(sheets, rows, schema)
    theirs = ids.join(named, ROW, "left_semi").select("id").distinct()
    gone = stage(named.unionByName(ids.join(theirs, "id", "left_semi").select(*ROW)).distinct(), os.path.join(out_dir, "gone"))
    gone.join(sheets.select("sheet_id", "path", "sheet_idx", "sheet_name"), "sheet_id").select("path", "sheet_idx", "sheet_name", "row_idx").write.parquet(os.path.join(out_dir, "erased"))
    return stage(without_full_names(rows.join(gone, ROW, "left_anti"), requests), os.path.join(out_dir, "sheet_rows"))
