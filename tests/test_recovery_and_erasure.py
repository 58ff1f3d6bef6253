"""Recovered sheets and erased people against plain versions.  All people are made up."""

from collections import defaultdict

import pytest

from sheetfold.functions.text import NULL_TOKENS, WHITESPACE
from sheetfold.plans.erase import erase_people
from sheetfold.session import work_dir
from sheetfold.sources.config import IDENTITY_MARKERS, RECORD_KEY, RecordSchema
from sheetfold.sources.requests import load_name_requests
from sheetfold.sources.tables import Corpus
from tests.helpers import corpus, record_schema


def name(cell):
    text = None if cell is None or cell in NULL_TOKENS else cell.strip(WHITESPACE)
    return text[:1].title() + text.lower()[1:] if text else None


@pytest.fixture(scope="module")
def source(spark, data_dir):
    c = Corpus(spark, f"{data_dir}/sf0.001")
    return c, RecordSchema.from_lines(c.schema_lines)


def plain_report(sheets, rows, schema):
    """The report with recovered sheets, row by row."""
    marker_of, by_sheet = schema.alias_map, defaultdict(dict)
    for r in rows:
        by_sheet[r.sheet_id][r.row_idx] = r.cells
    orders, people = {}, {}
    for sheet in sorted(sheets, key=lambda s: (s.path, s.sheet_idx, s.sheet_id)):
        headers, data = sheet.headers, sorted(by_sheet[sheet.sheet_id].items())
        if not any(marker_of.get(h) in IDENTITY_MARKERS for h in headers):
            at = next((i for i, (_, cells) in enumerate(data) if any(marker_of.get(c) in IDENTITY_MARKERS for c in cells)), None)
            if at is None:
                continue
            headers, data = data[at][1], data[at + 1:]
        seen = set()
        for _, cells in data:
            row = dict.fromkeys(schema.names)
            for i, h in enumerate(headers):
                if h in marker_of and h not in headers[:i] and i < len(cells) and cells[i] is not None and cells[i] not in NULL_TOKENS:
                    column = schema.column(marker_of[h])
                    row[column] = cells[i] if row[column] is None else row[column]
            row[schema.first_col], row[schema.last_col] = name(row[schema.first_col]), name(row[schema.last_col])
            order, person = row[schema.id_col], (row[schema.first_col], row[schema.last_col])
            key, table = (order, orders) if order is not None else (person, people)
            if key in seen or (order is None and None in person):
                continue
            seen.add(key)
            merged = table.setdefault(key, dict.fromkeys(schema.names))
            for c, v in row.items():
                merged[c] = v if merged[c] is None else merged[c]
    report = set()
    for order in orders.values():
        person = order[schema.first_col], order[schema.last_col]
        if None not in person:
            other = people.get(person, {})
            report.add(tuple(other.get(c) if v is None else v for c, v in order.items()))
    return report


def plain_erasure(sheets, rows, requests, schema):
    ids_at = {s.sheet_id: [i for i, h in enumerate(s.headers) if schema.alias_map.get(h) == RECORD_KEY] for s in sheets}

    def ids(r):
        cells = [r.cells[i] for i in ids_at[r.sheet_id] if i < len(r.cells)]
        return {c.strip(WHITESPACE).lower() for c in cells if c is not None and c not in NULL_TOKENS} - {""}

    lasts = defaultdict(set)
    for first, last in requests:
        lasts[first].add(last)
    full = {f"{a} {b}".lower() for a, b in requests}
    hit = []
    for r in rows:
        names = [name(c) for c in r.cells]
        hit.append(any(lasts.get(a, set()) & set(names[:i] + names[i + 1:]) for i, a in enumerate(names) if a))
    theirs = set().union(*[ids(r) for r, h in zip(rows, hit) if h])
    return {
        (r.sheet_id, r.row_idx, tuple(None if c is not None and c.strip(WHITESPACE).lower() in full else c for c in r.cells))
        for r, h in zip(rows, hit) if not h and not ids(r) & theirs
    }


def test_erasure_reaches_every_cell(spark):
    schema, out = record_schema(spark), work_dir(spark, "test_erasure")
    sheets, rows = corpus(spark, [
        {"path": "a.xlsx", "headers": ["Order ID", "First Name", "Last Name"], "rows": [["T1", " ADA", "stone"], ["t1 ", None, None], ["T2", "Ada", "Reed"], ["N/A", "Bo", "Bo"], ["N/A", "Bo", None], None]},
        {"path": "notes.xlsx", "headers": ["x", "y", "z"], "rows": [["Stone", None, "Ada"], [" ada STONE ", "Ada Stone's son", None], []]},
    ])
    requests = spark.createDataFrame([("Ada", "Stone"), ("Bo", "Bo")], "first_name string, last_name string")
    left = {(r.sheet_id, r.row_idx): r.cells for r in erase_people(sheets, rows, requests, schema, out).collect()}
    assert left == {(0, 2): ["T2", "Ada", "Reed"], (0, 4): ["N/A", "Bo", None], (0, 5): None, (1, 1): [None, "Ada Stone's son", None], (1, 2): []}
    assert {tuple(r) for r in spark.read.parquet(f"{out}/erased").collect()} == {("a.xlsx", 0, "Sheet1", 0), ("a.xlsx", 0, "Sheet1", 1), ("a.xlsx", 0, "Sheet1", 3), ("notes.xlsx", 0, "Sheet1", 0)}
