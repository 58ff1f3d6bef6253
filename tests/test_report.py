"""The report and the name search on a hand-checked corpus of made-up people."""

from pyspark.sql import functions as F

from sheetfold.operators import conform as C
from sheetfold.operators import merge as M
from sheetfold.operators.order import ranked_report
from sheetfold.plans import consolidate as P
from sheetfold.session import work_dir
from sheetfold.sources.requests import load_name_requests, validate_name_requests
from tests.helpers import as_set, corpus, golden_sheets, record_schema, requests_df

COLS = ["order_id", "test_result", "location", "first_name", "last_name", "dob", "phone"]


def _golden(spark):
    schema = record_schema(spark)
    sheets, rows = corpus(spark, golden_sheets())
    return schema, sheets, rows


def test_consolidate_golden(spark):
    schema, sheets, rows = _golden(spark)
    clean = P.staged_rows(sheets, rows, schema)
    report = P.build_report(clean, schema)
    assert report.columns == COLS
    got = [tuple(r) for r in report.orderBy("first_name", "last_name", "order_id").collect()]
    assert got == [
        ("T1", "Negative", "Lab", "Ada", "Stone", "1990-01-02", "555-0101"),
        ("T2", None, "Gym", "Ada", "Stone", "1990-01-02", "555-0101"),
        ("T3", "Positive", "Gym", "Boris", "Vale", None, None),
        ("T5", None, "Gym", "Mary ann", "O'hara", None, None),
    ]


def test_search_filters_before_merging(spark):
    schema, sheets, rows = _golden(spark)
    clean = P.staged_rows(sheets, rows, schema)
    # Request lines typed by hand, with a tab, a third token and an inner space.
    requests = load_name_requests(requests_df(spark, ["ADA\tstone", "Boris Vale extra", "Mary Ann O'Hara", "Dara Wren"]))
    report = P.build_report(clean, schema, requests=requests)
    got = [tuple(r) for r in report.orderBy("first_name", "last_name", "order_id").collect()]
    assert got == [
        ("T1", None, "Home", "Ada", "Stone", "1990-01-02", "555-0101"),
        ("T2", None, "Gym", "Ada", "Stone", "1990-01-02", "555-0101"),
        ("T3", "Positive", None, "Boris", "Vale", None, None),
    ]
    complete = P.filter_by_names(P.build_report(clean, schema), requests, schema)
    assert as_set(complete, ["order_id", "test_result"]) == {("T1", "Negative"), ("T2", None), ("T3", "Positive")}


def test_request_lines(spark):
    lines = ["", "Ada", "ADA\tstone", " ada  STONE\r", "Boris Vale extra", "Stone, Ada", "ada　stone"]
    out = {r.line_no: r for r in validate_name_requests(requests_df(spark, lines)).collect()}
    assert [out[i].status for i in range(1, 8)] == ["blank", "one_token", "ok", "ok", "extra_tokens", "ok", "ok"]
    assert (out[3].first_name, out[3].last_name, out[3].repeat) == ("Ada", "Stone", False)
    assert out[4].repeat and out[7].repeat
    assert (out[6].first_name, out[6].last_name) == ("Stone,", "Ada")
    pairs = as_set(load_name_requests(requests_df(spark, lines)), ["first_name", "last_name"])
    assert pairs == {("Ada", "Stone"), ("Boris", "Vale"), ("Stone,", "Ada")}


def test_sheet_rules(spark):
    schema = record_schema(spark)
    sheets, rows = corpus(
        spark,
        [
            {"path": "a.xlsx", "headers": ["Order ID", "Tube Number", "Result"], "rows": [["X1", "X1", "Negative"]]},
            {"path": "b.xlsx", "headers": ["Tube Number", "Result"], "rows": [["Y1", "Positive"]]},
            {"path": "c.xlsx", "headers": ["Weekly export", None, None], "rows": [["Order ID", "First Name", "Last Name"]]},
            {"path": "d.xlsx", "headers": [], "rows": []},
            {"path": "e.xlsx", "headers": ["order id", "Order ID ", "First Name", "Last Name", "Phone", "Phone"],
             "rows": [["Z", "Z", "Kit", "Fenn", "555-1", "555-2"], ["Z"]]},
            {"path": "f.xlsx", "headers": ["Code", "Description"], "rows": [["N", "neg"]]},
        ],
    )
    status = {r.path: r.status for r in C.validate_sheets(sheets, rows, schema).collect()}
    assert status == {
        "a.xlsx": "conflict", "b.xlsx": "valid", "c.xlsx": "no_identity",
        "d.xlsx": "empty", "e.xlsx": "valid", "f.xlsx": "no_identity",
    }
    conflicts = C.header_conflicts(sheets, schema).collect()
    assert [(r.path, r.marker, r.headers) for r in conflicts] == [("a.xlsx", "tube-number", ["Order ID", "Tube Number"])]
    staged = C.conform_sheets(sheets, rows, schema)
    got = as_set(staged, ["path", "order_id", "test_result", "first_name", "phone"])
    # The leftmost Phone wins; the short row reads its missing cells as null.
    assert got == {("b.xlsx", "Y1", "Positive", None, None), ("e.xlsx", None, None, "Kit", "555-1")}
    unknown = {r.path: r.unknown_headers for r in C.validate_sheets(sheets, rows, schema).collect()}
    assert unknown["e.xlsx"] == ["order id", "Order ID "]


def test_ids_and_null_tokens(spark):
    schema = record_schema(spark)
    sheets, rows = corpus(
        spark,
        [{
            "path": "a.xlsx", "headers": ["Order ID", "First Name", "Last Name", "Phone"],
            "rows": [["T1", "Ada", "NA", "1"], ["t1", "Ada", "Na", "2"], [" T1", "Ada", " NA ", "3"], ["T9", "Kit", "Fenn", None]],
        }, {
            "path": "b.xlsx", "headers": ["Order ID", "First Name", "Last Name", "Phone"],
            "rows": [["T8", "Kit", "Fenn", "555-7"]],
        }],
    )
    clean = P.staged_rows(sheets, rows, schema)
    orders = M.merge_orders(M.kept_order_rows(clean, schema), schema)
    assert as_set(orders, ["order_id", "last_name"]) == {("T1", None), ("t1", "Na"), (" T1", "Na"), ("T9", "Fenn"), ("T8", "Fenn")}
    # Two orders of one person never fill each other.
    report = P.build_report(clean, schema)
    assert as_set(report.filter(F.col("first_name") == "Kit"), ["order_id", "phone"]) == {("T9", None), ("T8", "555-7")}


def test_wider_person_key(spark):
    schema = record_schema(spark)
    sheets, rows = corpus(
        spark,
        [
            {"path": "a.xlsx", "headers": ["Order ID", "First Name", "Last Name", "DOB"],
             "rows": [["T1", "Ada", "Stone", "1990-01-02"], ["T2", "Ada", "Stone", None]]},
            {"path": "b.xlsx", "headers": ["First Name", "Last Name", "DOB", "Phone"],
             "rows": [["Ada", "Stone", "2001-09-09", "555-0101"], ["Ada", "Stone", "1990-01-02", "555-0199"]]},
        ],
    )
    clean = P.staged_rows(sheets, rows, schema)
    by_name = as_set(P.build_report(clean, schema), ["order_id", "phone"])
    assert by_name == {("T1", "555-0101"), ("T2", "555-0101")}
    key = M.person_key(schema, with_dob=True)
    by_dob = as_set(P.build_report(clean, schema, key=key), ["order_id", "dob", "phone"])
    assert by_dob == {("T1", "1990-01-02", "555-0199"), ("T2", None, None)}


def test_rank_is_total_and_partition_free(spark):
    schema, sheets, rows = _golden(spark)
    report = P.build_report(P.staged_rows(sheets, rows, schema), schema)
    ranked = ranked_report(report.repartition(3), schema, work_dir(spark, "test_rank"))
    got = [(r["rank"], r.order_id) for r in ranked.orderBy("rank").collect()]
    assert got == [(1, "T1"), (2, "T2"), (3, "T3"), (4, "T5")]


def test_heavy_person_keys_are_split(spark):
    schema = record_schema(spark)
    # A made-up walk-in placeholder name on most orders, plus one ordinary person.
    order_rows = [[f"W{i}", "test", "PATIENT", None, None] for i in range(40)] + [["K1", "Kit", "Fenn", None, None]]
    sheets, rows = corpus(
        spark,
        [
            {"path": "a.xlsx", "headers": ["Order ID", "First Name", "Last Name", "Location", "Phone"], "rows": order_rows},
            {"path": "b.xlsx", "headers": ["First Name", "Last Name", "Location", "Phone"],
             "rows": [["Test", "Patient", "Walk-in", "555-0000"], ["Kit", "Fenn", "Home", None]]},
        ],
    )
    clean = P.staged_rows(sheets, rows, schema)
    orders, people = P.merged_tables(clean, schema)
    plain = M.enrich_orders(orders, people, schema)
    split = M.enrich_orders(orders, people, schema, heavy_orders=7)
    cols = schema.names
    assert sorted(tuple(r) for r in split.select(*cols).collect()) == sorted(tuple(r) for r in plain.select(*cols).collect())
    assert split.count() == 41
    assert split.filter(F.col("location") == "Walk-in").count() == 40


def test_one_pass_report_equals_two_branches(spark):
    schema, sheets, rows = _golden(spark)
    # Made-up request lines.
    requests = load_name_requests(requests_df(spark, ["ADA\tstone", "Boris Vale extra"]))
    for req in (None, requests):
        two = P.run_report(sheets, rows, schema, work_dir(spark, "t_two"), requests=req)
        one = P.run_report(sheets, rows, schema, work_dir(spark, "t_one"), requests=req, one_pass=True)
        assert sorted(tuple(r) for r in one.collect()) == sorted(tuple(r) for r in two.collect())


def test_report_ignores_partitioning(spark):
    schema, sheets, rows = _golden(spark)
    base = sorted(tuple(r) for r in P.build_report(P.staged_rows(sheets, rows, schema), schema).collect())
    for n in (1, 3, 7):
        shuffled = rows.repartition(n).sortWithinPartitions(F.rand(n))
        got = sorted(tuple(r) for r in P.build_report(P.staged_rows(sheets.repartition(n), shuffled, schema), schema).collect())
        assert got == base


def test_report_ids_unique_on_corpus(spark, data_dir):
    import os

    from sheetfold.jobs.context import Context

    ctx = Context(spark, os.path.join(data_dir, "sf0.001"))
    report = P.build_report(ctx.clean(), ctx.schema)
    assert report.count() == report.select("order_id").distinct().count() > 0
    assert report.filter(F.col("first_name").isNull() | F.col("last_name").isNull()).count() == 0
