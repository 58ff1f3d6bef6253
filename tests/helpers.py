"""Small corpora built in memory for tests.  Every person and value is made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sheetfold.sources.config import RecordSchema

SHEETS_SCHEMA = (
    "sheet_id bigint, path string, sheet_idx int, sheet_name string, headers array<string>, "
    "modified_at timestamp, arrived_at timestamp"
)
ROWS_SCHEMA = "sheet_id bigint, row_idx bigint, cells array<string>"

# A compact configuration for the tests: record key, result, location, the
# two name columns, date of birth with two aliases, and phone.
TEST_CONFIG = [
    "tube-number: Order ID, Tube Number",
    "test-result: Test Result, Result",
    "location: Location",
    "first-name: First Name",
    "last-name: Last Name",
    "date-of-birth: DOB, Birth Date, Date of Birth",
    "phone: Phone",
]

BASE_TIME = dt.datetime(2021, 3, 1, 12, 0, 0)


def schema_lines(spark: SparkSession, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no int, line string")


def record_schema(spark: SparkSession, lines: list[str] = TEST_CONFIG) -> RecordSchema:
    return RecordSchema.from_lines(schema_lines(spark, lines))


def corpus(spark: SparkSession, sheets: list[dict]) -> tuple[DataFrame, DataFrame]:
    """Build (sheets, sheet_rows) from dicts with path, sheet_idx, headers, rows and optional day offset."""
    s_rows, r_rows = [], []
    for sid, sh in enumerate(sheets):
        when = BASE_TIME + dt.timedelta(days=sh.get("day", 0), hours=sh.get("hour", 0))
        arrived = when + dt.timedelta(hours=sh.get("delay_hours", 1))
        s_rows.append((sid, sh["path"], sh.get("sheet_idx", 0), sh.get("name", "Sheet1"), sh["headers"], when, arrived))
        for i, cells in enumerate(sh["rows"]):
            r_rows.append((sid, i, cells))
    return spark.createDataFrame(s_rows, SHEETS_SCHEMA), spark.createDataFrame(r_rows, ROWS_SCHEMA)


def golden_sheets() -> list[dict]:
    """Overlapping exports of four made-up people, with the usual defects."""
    return [
        {
            "path": "a_orders.xlsx", "sheet_idx": 0,
            "headers": ["Order ID", "First Name", "Last Name", "Location", "Notes"],
            "rows": [
                ["T1", "  aDA ", "STONE", None, "x"],
                ["T1", "Ada", "Stone", "Annex", None],
                ["T2", "ada", "stone", "Gym", None],
                ["T3", None, None, "Gym", None],
                ["T4", "Cleo", "  ", "Gym", None],
                ["T5", "MARY ANN", "O'HARA", "Gym", None],
                [None, None, None, "Gym", "y"],
            ],
        },
        {"path": "a_orders.xlsx", "sheet_idx": 1, "name": "Codes", "headers": ["Code", "Location"], "rows": [["G", "Gym"]]},
        {
            "path": "b_lab.xlsx", "sheet_idx": 0, "day": 1,
            "headers": ["Tube Number", "Result", "Location", "First Name", "Last Name"],
            "rows": [
                ["T1", "Negative", "Lab", None, None],
                ["T2", "N/A", "Lab", None, None],
                ["T3", "Positive", None, "boris", "VALE"],
                ["T6", "Negative", None, None, None],
            ],
        },
        {
            "path": "sub/c_roster.xlsx", "sheet_idx": 0, "day": 2,
            "headers": ["First Name", "Last Name", "Birth Date", "Phone", "Location"],
            "rows": [["Ada", "Stone", "1990-01-02", None, "Home"], ["Dara", "Wren", "1985-05-06", "555-0102", "Home"]],
        },
        {
            "path": "sub/c_roster.xlsx", "sheet_idx": 1, "day": 2,
            "headers": ["First Name", "Last Name", "Date of Birth", "Phone"],
            "rows": [["ADA", "STONE", "2001-09-09", "555-0101"]],
        },
    ]


def requests_df(spark: SparkSession, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no bigint, line string")


def as_set(df: DataFrame, cols: list[str]) -> set:
    return {tuple(r[c] for c in cols) for r in df.collect()}
