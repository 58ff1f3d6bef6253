"""Independent DuckDB statements of what the main jobs return, for tests.

Each constant is one SELECT over views named like the corpus tables
(``sheets``, ``sheet_rows``, ``schema_lines``, ``name_requests``).  They are
written straight from the rules, without sharing code with the Spark plans,
so a shared mistake cannot hide.  DuckDB's case mapping raises a leading
``ß`` to ``ẞ`` where the name rules give ``Ss``; the capitalization below
handles that one case, which is the only difference on the corpus texts.
"""

from __future__ import annotations

from sheetfold.functions.text import NULL_TOKENS, WHITESPACE

# The standard record of the corpus configuration: (marker, column name) in
# report order.
STANDARD_RECORD = (
    ("tube-number", "order_id"),
    ("doc", "collected_on"),
    ("test-result", "result"),
    ("location", "site"),
    ("test-date", "reported_on"),
    ("patient-ID", "patient_id"),
    ("first-name", "first_name"),
    ("last-name", "last_name"),
    ("date-of-birth", "dob"),
    ("phone", "phone"),
    ("email", "email"),
    ("street-address", "street"),
    ("city", "city"),
    ("state", "state"),
    ("zip", "zip"),
    ("gender", "sex"),
    ("ins-plan", "insurance"),
    ("ins-ID", "member_id"),
    ("specimen", "specimen_type"),
    ("lab", "performing_lab"),
    ("group", "group"),
    ("guardian", "guardian_name"),
    ("appt-time", "appointment_time"),
    ("symptoms", "any_symptoms_in_the_last_14_days"),
    ("exposure", "close_contact_with_a_confirmed_case_in_the_last_10_days"),
)

COLUMNS = [c for _, c in STANDARD_RECORD]
VALUE_COLUMNS = [c for c in COLUMNS if c != "order_id"]


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


WS = _lit(WHITESPACE)
TOKENS = ", ".join(_lit(t) for t in NULL_TOKENS)


def _q(c: str) -> str:
    return f'"{c}"'


def _cap(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL OR {x} = '' THEN NULL "
        f"WHEN starts_with({x}, 'ß') THEN 'Ss' || lower(substr({x}, 2)) "
        f"ELSE upper(substr({x}, 1, 1)) || lower(substr({x}, 2)) END"
    )


def _clean(x: str) -> str:
    return _cap(f"trim({x}, {WS})")


_PIVOT = ",\n    ".join(
    f"first(CASE WHEN v IN ({TOKENS}) THEN NULL ELSE v END) FILTER (WHERE marker = {_lit(m)}) AS {_q(c)}"
    for m, c in STANDARD_RECORD
)

# Conformed rows of valid, unquarantined sheets, anonymous rows dropped, with
# provenance; names not yet cleaned.  Ends in the relation ``conformed``.
CONFORMED_CTE = f"""
cfg_lines AS (
  SELECT line_no, line, strpos(line, ':') AS colon FROM schema_lines
  WHERE trim(line, {WS}) <> '' AND strpos(line, ':') > 0
),
cfg AS (
  SELECT row_number() OVER (ORDER BY line_no) AS position,
         trim(substr(line, 1, colon - 1), {WS}) AS marker,
         list_transform(string_split(substr(line, colon + 1), ','), lambda x: trim(x, {WS})) AS pieces
  FROM cfg_lines
),
spellings AS (
  SELECT position, marker, pieces[1] AS alias FROM cfg
  UNION ALL
  SELECT position, marker, unnest(pieces[2:]) AS alias FROM cfg
),
alias_tbl AS (
  SELECT alias, arg_max(marker, position) AS marker FROM spellings WHERE alias <> '' GROUP BY alias
),
hdr AS (
  SELECT sheet_id, unnest(headers) AS header, unnest(generate_series(0, len(headers) - 1)) AS col_idx
  FROM sheets WHERE len(headers) > 0
),
hm AS (
  SELECT h.sheet_id, h.col_idx, h.header, a.marker FROM hdr h LEFT JOIN alias_tbl a ON a.alias = h.header
),
sheet_stat AS (
  SELECT s.sheet_id, s.path, s.sheet_idx, s.sheet_name, s.arrived_at, len(s.headers) = 0 AS empty,
         coalesce(bool_or(hm.marker IN ('tube-number', 'first-name', 'last-name')), false) AS identity,
         count(DISTINCT CASE WHEN hm.marker IS NOT NULL THEN hm.marker || chr(0) || hm.header END)
           > count(DISTINCT hm.marker) AS conflict
  FROM sheets s LEFT JOIN hm ON hm.sheet_id = s.sheet_id
  GROUP BY s.sheet_id, s.path, s.sheet_idx, s.sheet_name, s.arrived_at, s.headers
),
sheet_status AS (
  SELECT *, CASE WHEN empty THEN 'empty' WHEN NOT identity THEN 'no_identity' WHEN conflict THEN 'conflict'
                 ELSE 'valid' END AS status
  FROM sheet_stat
),
usable AS (SELECT * FROM sheet_stat WHERE NOT empty AND identity AND NOT conflict),
pos AS (SELECT sheet_id, marker, min(col_idx) AS p FROM hm WHERE marker IS NOT NULL GROUP BY sheet_id, marker),
cell_long AS (
  SELECT r.sheet_id, r.row_idx, pos.marker, r.cells[pos.p + 1] AS v
  FROM sheet_rows r JOIN usable u ON u.sheet_id = r.sheet_id JOIN pos ON pos.sheet_id = r.sheet_id
),
padded AS (
  SELECT sheet_id, row_idx,
    {_PIVOT}
  FROM cell_long GROUP BY sheet_id, row_idx
),
anon_dropped AS (
  SELECT * FROM padded WHERE coalesce(order_id, first_name, last_name) IS NOT NULL
),
conformed AS (
  SELECT p.*, u.path, u.sheet_idx, u.arrived_at FROM anon_dropped p JOIN usable u ON u.sheet_id = p.sheet_id
)"""

_CLEAN_SELECT = ", ".join(
    (f"{_clean(_q(c))} AS {_q(c)}" if c in ("first_name", "last_name") else _q(c)) for c in COLUMNS
)

# ``clean``: conformed rows with cleaned names.
CLEAN_CTE = CONFORMED_CTE + f""",
clean AS (
  SELECT sheet_id, row_idx, path, sheet_idx, arrived_at, {_CLEAN_SELECT} FROM conformed
)"""

REQUESTS_CTE = f"""
req_tokens AS (
  SELECT line_no, list_filter(regexp_split_to_array(line, '[' || {WS} || ']+'), lambda t: t <> '') AS t
  FROM name_requests
),
requests AS (
  SELECT DISTINCT {_cap('t[1]')} AS first_name, {_cap('t[2]')} AS last_name FROM req_tokens WHERE len(t) >= 2
)"""


def _first(c: str, order: str) -> str:
    return f"first({_q(c)} ORDER BY {order}) FILTER (WHERE {_q(c)} IS NOT NULL) AS {_q(c)}"


PATH_ORDER = "path, sheet_idx, sheet_id"
ARRIVAL_ORDER = "arrived_at, path, sheet_idx, sheet_id"


def report_sql(source: str = "clean", order: str = PATH_ORDER, prefix: str = "", with_dob: bool = False) -> str:
    """Merge, enrichment and identity filter over the relation ``source``.

    Defines ``{prefix}kept_orders``, ``{prefix}kept_people``, ``{prefix}orders``,
    ``{prefix}people``, ``{prefix}enriched`` (every merged order) and
    ``{prefix}report``.
    """
    key = ["first_name", "last_name"] + (["dob"] if with_dob else [])
    order_cols = ",\n    ".join(_first(c, order) for c in VALUE_COLUMNS)
    person_cols = ",\n    ".join(_first(c, order) for c in VALUE_COLUMNS if c not in key)
    filled = ", ".join(
        (f"o.{_q(c)}" if c in ["order_id", *key] else f"coalesce(o.{_q(c)}, p.{_q(c)}) AS {_q(c)}")
        for c in COLUMNS
    )
    key_present = " AND ".join(f"{k} IS NOT NULL" for k in key)
    key_list = ", ".join(key)
    on = " AND ".join(f"p.{k} = o.{k}" for k in key)
    people_select = ", ".join(("NULL::VARCHAR AS order_id" if c == "order_id" else _q(c)) for c in COLUMNS)
    return f"""
{prefix}kept_orders AS (
  SELECT * FROM {source} WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sheet_id, order_id ORDER BY row_idx) = 1
),
{prefix}kept_people AS (
  SELECT * FROM {source} WHERE order_id IS NULL AND {key_present}
  QUALIFY row_number() OVER (PARTITION BY sheet_id, {key_list} ORDER BY row_idx) = 1
),
{prefix}orders AS (
  SELECT order_id,
    {order_cols}
  FROM {prefix}kept_orders GROUP BY order_id
),
{prefix}people_merged AS (
  SELECT {key_list},
    {person_cols}
  FROM {prefix}kept_people GROUP BY {key_list}
),
{prefix}people AS (SELECT {people_select} FROM {prefix}people_merged),
{prefix}enriched AS (
  SELECT {filled}
  FROM {prefix}orders o LEFT JOIN {prefix}people_merged p ON {on}
),
{prefix}report AS (
  SELECT * FROM {prefix}enriched WHERE order_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_STD = ", ".join(_q(c) for c in COLUMNS)
_HEADERS = dict(
    zip(
        COLUMNS,
        [
            "Order ID", "Collected On", "Result", "Site", "Reported On", "Patient ID", "First Name", "Last Name",
            "DOB", "Phone", "Email", "Street", "City", "State", "Zip", "Sex", "Insurance", "Member ID",
            "Specimen Type", "Performing Lab", "Group", "Guardian Name", "Appointment Time",
            "Any symptoms in the last 14 days?", "Close contact with a confirmed case in the last 10 days?",
        ],
    )
)


def _unpivot(rel: str, columns: list[str], keys: str, extra: str = "") -> str:
    """One row per (key, column) of ``rel``: ``column`` is the standard header, ``value`` the cell."""
    return " UNION ALL ".join(
        f"SELECT {keys}, {_lit(_HEADERS[c])} AS \"column\", {_q(c)} AS value{extra} FROM {rel}" for c in columns
    )


CONSOLIDATE = _with(CLEAN_CTE, report_sql()) + "SELECT * FROM report"

SEARCH_BY_NAMES = (
    _with(CLEAN_CTE, REQUESTS_CTE, """
wanted AS (
  SELECT c.* FROM clean c SEMI JOIN requests r ON r.first_name = c.first_name AND r.last_name = c.last_name
)""", report_sql("wanted")) + "SELECT * FROM report"
)

SEARCH_COMPLETE_RECORDS = (
    _with(CLEAN_CTE, REQUESTS_CTE, report_sql())
    + "SELECT r.* FROM report r SEMI JOIN requests q ON q.first_name = r.first_name AND q.last_name = r.last_name"
)

CONFORM_SHEETS = _with(CONFORMED_CTE) + f"SELECT sheet_id, row_idx, path, sheet_idx, arrived_at, {_STD} FROM conformed"

CLEAN_NAMES = _with(CLEAN_CTE) + f"SELECT sheet_id, row_idx, {_STD} FROM clean"

PROJECT_STANDARD = CLEAN_NAMES

LOAD_NAME_REQUESTS = _with(REQUESTS_CTE) + "SELECT * FROM requests"

# The incremental merge ends in the report under arrival precedence.
MERGE_INCREMENT = _with(CLEAN_CTE, report_sql(order=ARRIVAL_ORDER)) + "SELECT * FROM report"

LOAD_SCHEMA_TABLE = _with(CONFORMED_CTE) + (
    "SELECT position::INTEGER AS position, marker, pieces[1] AS standard, "
    "list_filter(pieces[2:], lambda a: a <> '') AS aliases FROM cfg"
)

BUILD_ALIAS_TABLE = _with(CONFORMED_CTE) + "SELECT alias, marker FROM alias_tbl"

RENAME_ALIASES = _with(CONFORMED_CTE) + "SELECT sheet_id, col_idx::INTEGER AS col_idx, header, marker FROM hm"

SKIP_INVALID_SHEETS = _with(CONFORMED_CTE) + "SELECT sheet_id, identity AS valid FROM sheet_stat"

HEADER_CONFLICTS = _with(CONFORMED_CTE, """
spelled AS (
  SELECT sheet_id, marker, header, min(col_idx) AS first_idx FROM hm WHERE marker IS NOT NULL GROUP BY ALL
),
clash AS (
  SELECT sheet_id, marker, list(header ORDER BY first_idx) AS headers FROM spelled GROUP BY ALL HAVING count(*) > 1
)""") + (
    "SELECT s.sheet_id, s.path, s.sheet_idx, s.sheet_name, c.marker, c.headers "
    "FROM clash c JOIN sheet_stat s ON s.sheet_id = c.sheet_id WHERE s.identity"
)

VALIDATE_SHEETS = _with(CONFORMED_CTE, """
n AS (SELECT sheet_id, count(*) AS n_rows FROM sheet_rows GROUP BY sheet_id),
unk AS (
  SELECT sheet_id, list(header ORDER BY col_idx) AS unknown_headers FROM hm
  WHERE marker IS NULL AND header IS NOT NULL GROUP BY sheet_id
)""") + (
    "SELECT s.sheet_id, s.path, s.sheet_idx, s.status, coalesce(n.n_rows, 0) AS n_rows, "
    "coalesce(u.unknown_headers, []::VARCHAR[]) AS unknown_headers "
    "FROM sheet_status s LEFT JOIN n ON n.sheet_id = s.sheet_id LEFT JOIN unk u ON u.sheet_id = s.sheet_id"
)

NULL_SENTINELS = (
    f"SELECT sheet_id, row_idx, list_transform(cells, lambda c: CASE WHEN c IN ({TOKENS}) THEN NULL ELSE c END) AS cells "
    "FROM sheet_rows"
)

PAD_MISSING_COLUMNS = _with(CONFORMED_CTE) + f"SELECT sheet_id, row_idx, {_STD} FROM padded"

DROP_ANONYMOUS_ROWS = _with(CONFORMED_CTE) + f"SELECT sheet_id, row_idx, {_STD} FROM anon_dropped"

_RAW_NAMES = """
raw_names AS (
  SELECT DISTINCT raw FROM (SELECT first_name AS raw FROM anon_dropped UNION ALL SELECT last_name FROM anon_dropped)
  WHERE raw IS NOT NULL
)"""

STRIP_WHITESPACE = _with(CONFORMED_CTE, _RAW_NAMES) + f"SELECT raw, trim(raw, {WS}) AS stripped FROM raw_names"

CAPITALIZE_NAME = _with(CONFORMED_CTE, _RAW_NAMES) + (
    f"SELECT text, {_cap('text')} AS capitalized FROM "
    f"(SELECT DISTINCT trim(raw, {WS}) AS text FROM raw_names) WHERE text <> ''"
)

BLANK_TO_NULL = _with(CONFORMED_CTE) + (
    f"SELECT sheet_id, row_idx, {_clean('first_name')} AS first_name, {_clean('last_name')} AS last_name FROM anon_dropped"
)

FULL_NAME_KEY = _with(CLEAN_CTE) + (
    "SELECT sheet_id, row_idx, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name FROM clean"
)

SPLIT_BY_KEY = _with(CLEAN_CTE) + (
    "SELECT sheet_id, row_idx, CASE WHEN order_id IS NOT NULL THEN 'order' ELSE 'person' END AS branch, "
    "order_id, first_name, last_name FROM clean"
)

DEDUPE_KEEP_FIRST = _with(CLEAN_CTE, report_sql()) + (
    "SELECT sheet_id, row_idx, order_id, first_name, last_name FROM kept_orders UNION ALL "
    "SELECT sheet_id, row_idx, order_id, first_name, last_name FROM kept_people"
)

MERGE_ORDERS = _with(CLEAN_CTE, report_sql()) + f"SELECT {_STD} FROM orders"

MERGE_PEOPLE = _with(CLEAN_CTE, report_sql()) + f"SELECT {_STD} FROM people"

ENRICH_ORDERS = _with(CLEAN_CTE, report_sql()) + f"SELECT {_STD} FROM enriched"

REQUIRE_IDENTITY = CONSOLIDATE

CONSOLIDATE_BY_NAME_AND_DOB = _with(CLEAN_CTE, report_sql(with_dob=True)) + "SELECT * FROM report"

FILL_MISSING = _with(
    CLEAN_CTE,
    """
early_rows AS (SELECT * FROM clean WHERE arrived_at < TIMESTAMPTZ '2021-07-01 00:00:00+00'),
late_rows AS (SELECT * FROM clean WHERE NOT (arrived_at < TIMESTAMPTZ '2021-07-01 00:00:00+00'))""",
    report_sql("early_rows", prefix="l_"),
    report_sql("late_rows", prefix="r_"),
) + (
    "SELECT coalesce(l.order_id, r.order_id) AS order_id, "
    + ", ".join(f"coalesce(l.{_q(c)}, r.{_q(c)}) AS {_q(c)}" for c in VALUE_COLUMNS)
    + " FROM l_orders l FULL OUTER JOIN r_orders r ON l.order_id = r.order_id"
)

VALIDATE_NAME_REQUESTS = _with(f"""
req_tokens AS (
  SELECT line_no, list_filter(regexp_split_to_array(line, '[' || {WS} || ']+'), lambda t: t <> '') AS t
  FROM name_requests
),
parsed AS (
  SELECT line_no, len(t)::INTEGER AS n_tokens,
         CASE WHEN len(t) >= 2 THEN {_cap('t[1]')} END AS first_name,
         CASE WHEN len(t) >= 2 THEN {_cap('t[2]')} END AS last_name
  FROM req_tokens
)""") + (
    "SELECT line_no, CASE WHEN n_tokens = 0 THEN 'blank' WHEN n_tokens = 1 THEN 'one_token' "
    "WHEN n_tokens >= 3 THEN 'extra_tokens' ELSE 'ok' END AS status, first_name, last_name, n_tokens, "
    "CASE WHEN first_name IS NULL THEN false ELSE "
    "row_number() OVER (PARTITION BY first_name, last_name ORDER BY line_no) > 1 END AS \"repeat\" FROM parsed"
)

FILTER_BY_NAMES = _with(CLEAN_CTE, REQUESTS_CTE) + (
    f"SELECT sheet_id, row_idx, {_STD} FROM clean c "
    "SEMI JOIN requests r ON r.first_name = c.first_name AND r.last_name = c.last_name"
)

SORT_REPORT = _with(CLEAN_CTE, report_sql()) + (
    f"SELECT row_number() OVER (ORDER BY first_name, last_name, order_id) AS rank, {_STD} FROM report"
)

NAME_SPELLING_VARIANTS = _with(CLEAN_CTE, """
pairs AS (
  SELECT c.first_name, c.last_name, a.first_name AS raw_first, a.last_name AS raw_last
  FROM clean c JOIN anon_dropped a ON a.sheet_id = c.sheet_id AND a.row_idx = c.row_idx
  WHERE c.first_name IS NOT NULL AND c.last_name IS NOT NULL
)""") + (
    "SELECT first_name, last_name, count(DISTINCT (raw_first, raw_last)) AS n_spellings, count(*) AS n_rows "
    "FROM pairs GROUP BY ALL HAVING count(DISTINCT (raw_first, raw_last)) >= 2"
)

NAMESAKE_CONFLICTS = _with(CLEAN_CTE) + (
    "SELECT first_name, last_name, list_sort(list(DISTINCT dob) FILTER (WHERE dob IS NOT NULL)) AS dobs, "
    "count(DISTINCT order_id) AS n_orders FROM clean WHERE first_name IS NOT NULL AND last_name IS NOT NULL "
    "GROUP BY ALL HAVING count(DISTINCT dob) >= 2"
)

ORDERS_PER_PERSON = _with(CLEAN_CTE, report_sql()) + (
    "SELECT first_name, last_name, count(*) AS n_orders, count(result) AS n_with_result, "
    "count(DISTINCT dob) AS n_dobs FROM report GROUP BY ALL"
)

REQUESTS_NOT_FOUND = _with(
    CLEAN_CTE, REQUESTS_CTE, """
wanted AS (
  SELECT c.* FROM clean c SEMI JOIN requests r ON r.first_name = c.first_name AND r.last_name = c.last_name
)""", report_sql("wanted", prefix="s_")
) + (
    "SELECT q.first_name, q.last_name, EXISTS (SELECT 1 FROM clean c WHERE c.first_name = q.first_name "
    "AND c.last_name = q.last_name) AS in_sources FROM requests q "
    "ANTI JOIN s_report r ON r.first_name = q.first_name AND r.last_name = q.last_name"
)

REQUEST_MATCH_COUNTS = _with(
    CLEAN_CTE, REQUESTS_CTE, """
wanted AS (
  SELECT c.* FROM clean c SEMI JOIN requests r ON r.first_name = c.first_name AND r.last_name = c.last_name
)""", report_sql("wanted", prefix="s_"), report_sql()
) + (
    "SELECT q.first_name, q.last_name, "
    "(SELECT count(*) FROM s_report r WHERE r.first_name = q.first_name AND r.last_name = q.last_name) AS n_search, "
    "(SELECT count(*) FROM report r WHERE r.first_name = q.first_name AND r.last_name = q.last_name) AS n_complete, "
    "(SELECT count(result) FROM s_report r WHERE r.first_name = q.first_name AND r.last_name = q.last_name) "
    "AS n_results_search, "
    "(SELECT count(result) FROM report r WHERE r.first_name = q.first_name AND r.last_name = q.last_name) "
    "AS n_results_complete FROM requests q"
)

DROPPED_ORDERS = _with(CLEAN_CTE, report_sql()) + (
    "SELECT e.order_id, CASE WHEN e.first_name IS NULL AND e.last_name IS NULL THEN 'both' "
    "WHEN e.first_name IS NULL THEN 'first' ELSE 'last' END AS missing, "
    "(SELECT count(DISTINCT sheet_id) FROM clean c WHERE c.order_id = e.order_id) AS n_sheets, e.result "
    "FROM enriched e WHERE e.first_name IS NULL OR e.last_name IS NULL"
)

PEOPLE_WITHOUT_ORDERS = _with(CLEAN_CTE, report_sql()) + (
    "SELECT p.first_name, p.last_name, p.dob, "
    "(SELECT count(*) FROM kept_people k WHERE k.first_name = p.first_name AND k.last_name = p.last_name) AS n_rows "
    "FROM people p ANTI JOIN enriched e ON e.first_name = p.first_name AND e.last_name = p.last_name"
)


def _sourced(rel: str, key: str, columns: list[str]) -> str:
    """First non-null value per column with its source row, one row per (key, column)."""
    keys = key
    body = _unpivot(rel, columns, keys, extra=", path, sheet_idx, sheet_id, row_idx")
    return (
        f"SELECT {keys}, \"column\", arg_min(value, (path, sheet_idx, sheet_id)) AS value, "
        f"arg_min(path, (path, sheet_idx, sheet_id)) AS path, arg_min(sheet_idx, (path, sheet_idx, sheet_id)) AS sheet_idx, "
        f"arg_min(row_idx, (path, sheet_idx, sheet_id)) AS row_idx FROM ({body}) WHERE value IS NOT NULL "
        f"GROUP BY {keys}, \"column\""
    )


_PROVENANCE = _with(
    CLEAN_CTE,
    report_sql(),
    f"""
order_src AS ({_sourced("kept_orders", "order_id", VALUE_COLUMNS)}),
person_src AS ({_sourced("kept_people", "first_name, last_name", [c for c in VALUE_COLUMNS if c not in ("first_name", "last_name")])}),
report_cells AS ({_unpivot("report", VALUE_COLUMNS, "order_id, first_name, last_name")}),
provenance AS (
  SELECT r.order_id, r."column",
         CASE WHEN o.value IS NOT NULL THEN 'order' WHEN p.value IS NOT NULL THEN 'person' END AS via,
         coalesce(o.path, p.path) AS path, coalesce(o.sheet_idx, p.sheet_idx) AS sheet_idx,
         coalesce(o.row_idx, p.row_idx) AS row_idx
  FROM report_cells r
  LEFT JOIN order_src o ON o.order_id = r.order_id AND o."column" = r."column"
  LEFT JOIN person_src p ON p.first_name = r.first_name AND p.last_name = r.last_name AND p."column" = r."column"
)""",
)

ORDER_PROVENANCE = _PROVENANCE + "SELECT * FROM provenance WHERE via IS NOT NULL"

ENRICHMENT_AUDIT = _PROVENANCE + (
    "SELECT \"column\", count(*) FILTER (WHERE via = 'order') AS n_from_order, "
    "count(*) FILTER (WHERE via = 'person') AS n_from_person, count(*) FILTER (WHERE via IS NULL) AS n_null "
    "FROM provenance GROUP BY \"column\""
)

COLUMN_FILL_RATES = _with(CLEAN_CTE, report_sql(), f"cells AS ({_unpivot('report', COLUMNS, 'order_id AS k')})") + (
    "SELECT \"column\", count(*) AS n_rows, count(value) AS n_filled, "
    "CASE WHEN count(*) > 0 THEN count(value) / count(*) ELSE 0.0 END AS fill_rate FROM cells GROUP BY \"column\""
)

RAGGED_ROWS = (
    "SELECT r.sheet_id, r.row_idx, len(r.cells)::INTEGER AS n_cells, len(s.headers)::INTEGER AS n_headers, "
    "CASE WHEN len(r.cells) > len(s.headers) THEN r.cells[len(s.headers) + 1:] ELSE []::VARCHAR[] END AS extra_values "
    "FROM sheet_rows r JOIN sheets s ON s.sheet_id = r.sheet_id WHERE len(r.cells) <> len(s.headers)"
)

NULL_TOKEN_COUNTS = _with(CONFORMED_CTE) + (
    "SELECT h.\"column\", l.v AS token, count(*) AS n FROM cell_long l JOIN ("
    + " UNION ALL ".join(f"SELECT {_lit(m)} AS marker, {_lit(_HEADERS[c])} AS \"column\"" for m, c in STANDARD_RECORD)
    + f") h ON h.marker = l.marker WHERE l.v IN ({TOKENS}) GROUP BY ALL"
)

DUPLICATE_ROWS_IN_SHEET = (
    "SELECT sheet_id, min(row_idx) AS first_row_idx, count(*) AS n_copies, cells FROM sheet_rows "
    "GROUP BY sheet_id, cells HAVING count(*) >= 2"
)

SAME_SHEET_CONFLICTS = _with(
    CLEAN_CTE,
    f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sheet_id, order_id ORDER BY row_idx) AS rn,
         count(*) OVER (PARTITION BY sheet_id, order_id) AS n_rows
  FROM clean WHERE order_id IS NOT NULL
),
firsts AS (SELECT * FROM ranked WHERE rn = 1),
diffs AS (
  SELECT l.sheet_id, l.order_id, c.pos, c.header FROM ranked l JOIN firsts f ON f.sheet_id = l.sheet_id AND f.order_id = l.order_id
  CROSS JOIN (VALUES {", ".join(f"({i}, {_lit(_HEADERS[c])})" for i, c in enumerate(VALUE_COLUMNS))}) c(pos, header)
  WHERE l.rn > 1 AND CASE c.pos {" ".join(f"WHEN {i} THEN l.{_q(c)} IS NOT NULL AND l.{_q(c)} IS DISTINCT FROM f.{_q(c)}" for i, c in enumerate(VALUE_COLUMNS))} END
)""",
) + (
    "SELECT f.sheet_id, f.order_id, f.row_idx AS kept_row_idx, f.n_rows, "
    "list(d.header ORDER BY d.pos) AS columns FROM firsts f JOIN (SELECT DISTINCT * FROM diffs) d "
    "ON d.sheet_id = f.sheet_id AND d.order_id = f.order_id GROUP BY f.sheet_id, f.order_id, f.row_idx, f.n_rows"
)

ORDER_CONFLICTS = _with(
    CLEAN_CTE, report_sql(),
    f"long AS ({_unpivot('kept_orders', VALUE_COLUMNS, 'order_id', extra=', path, sheet_idx, sheet_id')})",
) + (
    "SELECT order_id, \"column\", arg_min(value, (path, sheet_idx, sheet_id)) AS kept_value, "
    "list_filter(list_sort(list(DISTINCT value)), lambda v: v <> arg_min(value, (path, sheet_idx, sheet_id))) AS other_values "
    "FROM long WHERE value IS NOT NULL GROUP BY order_id, \"column\" HAVING count(DISTINCT value) >= 2"
)

ORDER_ID_VARIANTS = _with(CONFORMED_CTE) + (
    f"SELECT upper(trim(order_id, {WS})) AS canonical, list_sort(list(DISTINCT order_id)) AS variants, "
    "count(DISTINCT order_id)::INTEGER AS n_variants FROM conformed WHERE order_id IS NOT NULL "
    "GROUP BY 1 HAVING count(DISTINCT order_id) >= 2"
)

SHEET_CATALOG = _with(CONFORMED_CTE, "n AS (SELECT sheet_id, count(*) AS n_rows FROM sheet_rows GROUP BY sheet_id)") + (
    "SELECT s.path, count(*)::INTEGER AS n_sheets, count(*) FILTER (WHERE s.status = 'valid')::INTEGER AS n_valid, "
    "coalesce(sum(n.n_rows), 0)::BIGINT AS n_rows, "
    "coalesce(sum(n.n_rows) FILTER (WHERE s.status = 'valid'), 0)::BIGINT AS n_valid_rows, "
    "min(x.modified_at) AS modified_at, min(x.arrived_at) AS arrived_at, "
    "min(x.arrived_at) > min(x.modified_at) + INTERVAL 24 HOURS AS late "
    "FROM sheet_status s JOIN sheets x ON x.sheet_id = s.sheet_id LEFT JOIN n ON n.sheet_id = s.sheet_id GROUP BY s.path"
)

FILE_CONTRIBUTION = _with(CLEAN_CTE, report_sql(), """
kept AS (
  SELECT path, order_id, 'order' AS branch FROM kept_orders UNION ALL SELECT path, NULL, 'person' FROM kept_people
)""") + (
    "SELECT path, count(*) FILTER (WHERE branch = 'order') AS n_order_rows, "
    "count(*) FILTER (WHERE branch = 'person') AS n_person_rows, count(DISTINCT order_id) AS n_orders, "
    "count(DISTINCT order_id) FILTER (WHERE order_id IN (SELECT order_id FROM report)) AS n_in_report "
    "FROM kept GROUP BY path"
)

LATE_FILES = """
WITH files AS (SELECT path, min(modified_at) AS modified_at, min(arrived_at) AS arrived_at FROM sheets GROUP BY path)
SELECT f.path, f.modified_at, f.arrived_at,
       (epoch_us(f.arrived_at) - epoch_us(f.modified_at)) / 3600e6 AS delay_hours,
       (SELECT count(*) FROM files o WHERE o.path <> f.path AND o.modified_at > f.modified_at
          AND o.arrived_at < f.arrived_at) AS n_overtaken
FROM files f WHERE f.arrived_at > f.modified_at + INTERVAL 24 HOURS
"""

SCHEMA_CONFIG_ISSUES = _with(CONFORMED_CTE, """
roles AS (SELECT unnest(['tube-number', 'first-name', 'last-name', 'date-of-birth']) AS marker),
line_spellings AS (
  SELECT DISTINCT position, marker, alias FROM spellings WHERE alias <> ''
)""") + (
    "SELECT 'missing_role' AS kind, marker AS subject, NULL::VARCHAR AS marker FROM roles "
    "WHERE marker NOT IN (SELECT marker FROM cfg) UNION ALL "
    "SELECT 'repeated_marker', marker, marker FROM cfg GROUP BY marker HAVING count(*) > 1 UNION ALL "
    "SELECT 'shared_spelling', alias, arg_max(marker, position) FROM line_spellings GROUP BY alias HAVING count(*) > 1"
)

INCREMENT_CHANGES = _with(
    CLEAN_CTE, report_sql(order=ARRIVAL_ORDER),
    f"""
cells AS ({_unpivot('kept_orders', VALUE_COLUMNS, 'order_id', extra=', arrived_at, path, sheet_idx, sheet_id')}),
first_fill AS (
  SELECT order_id, "column", (min(arrived_at) AT TIME ZONE 'UTC')::DATE AS day
  FROM cells WHERE value IS NOT NULL GROUP BY ALL
),
key_day AS (
  SELECT order_id, (min(arrived_at) AT TIME ZONE 'UTC')::DATE AS key_day FROM kept_orders GROUP BY ALL
),
batches AS (
  SELECT (s.arrived_at AT TIME ZONE 'UTC')::DATE AS batch_day, count(DISTINCT s.path) AS n_files, coalesce(sum(n.n), 0) AS n_rows
  FROM sheets s LEFT JOIN (SELECT sheet_id, count(*) AS n FROM sheet_rows GROUP BY ALL) n ON n.sheet_id = s.sheet_id
  GROUP BY ALL
),
ready AS (
  SELECT k.order_id, greatest(k.key_day, max(f.day)) AS day FROM key_day k JOIN first_fill f ON f.order_id = k.order_id
  WHERE f."column" IN ('First Name', 'Last Name') GROUP BY k.order_id, k.key_day HAVING count(*) = 2
)""",
) + (
    "SELECT b.batch_day, b.n_files, b.n_rows::BIGINT AS n_rows, "
    "(SELECT count(*) FROM key_day k WHERE k.key_day = b.batch_day) AS n_new_orders, "
    "(SELECT count(DISTINCT f.order_id) FROM first_fill f JOIN key_day k ON k.order_id = f.order_id "
    " WHERE f.day = b.batch_day AND f.day > k.key_day) AS n_filled_orders, "
    "(SELECT count(*) FROM ready r WHERE r.day <= b.batch_day) AS n_report FROM batches b"
)

STREAM_INGEST_SHEETS = CONFORM_SHEETS

STREAM_ARRIVAL_VOLUME = """
WITH files AS (
  SELECT s.path, (min(s.modified_at) AT TIME ZONE 'UTC')::DATE AS day, min(s.arrived_at) AS arrived_at, sum(coalesce(n.n, 0)) AS n_rows
  FROM sheets s LEFT JOIN (SELECT sheet_id, count(*) AS n FROM sheet_rows GROUP BY ALL) n ON n.sheet_id = s.sheet_id
  GROUP BY s.path
),
f AS (SELECT *, arrived_at > ((day + 1)::TIMESTAMP AT TIME ZONE 'UTC') + INTERVAL 72 HOURS AS late FROM files)
SELECT day, count(*) FILTER (WHERE NOT late) AS n_files,
       coalesce(sum(n_rows) FILTER (WHERE NOT late), 0)::BIGINT AS n_rows,
       count(*) FILTER (WHERE late) AS n_late_files,
       coalesce(sum(n_rows) FILTER (WHERE late), 0)::BIGINT AS n_late_rows
FROM f GROUP BY day
"""

STREAM_SEARCH_ALERTS = _with(CLEAN_CTE, REQUESTS_CTE) + (
    "SELECT first_name, last_name, m.arrived_at, m.path, m.sheet_idx, m.row_idx, m.order_id FROM ("
    "SELECT c.first_name, c.last_name, min({'arrived_at': c.arrived_at, 'path': c.path, 'sheet_idx': c.sheet_idx, "
    "'row_idx': c.row_idx, 'order_id': c.order_id}) AS m "
    "FROM clean c SEMI JOIN requests r ON r.first_name = c.first_name AND r.last_name = c.last_name "
    "GROUP BY c.first_name, c.last_name)"
)

STREAM_MERGE_INCREMENT = MERGE_INCREMENT

UNKNOWN_HEADERS = _with(CONFORMED_CTE, f"""
n AS (SELECT sheet_id, count(*) AS n_rows FROM sheet_rows GROUP BY sheet_id),
unknown AS (SELECT DISTINCT sheet_id, header FROM hm WHERE marker IS NULL AND header IS NOT NULL),
folded AS (
  SELECT lower(trim(alias, {WS})) AS k, arg_max(marker, position) AS marker
  FROM (SELECT DISTINCT position, marker, alias FROM spellings WHERE alias <> '') GROUP BY 1
)""") + (
    "SELECT u.header, count(*) AS n_sheets, coalesce(sum(n.n_rows), 0)::BIGINT AS n_rows, "
    f"(SELECT marker FROM folded f WHERE f.k = lower(trim(u.header, {WS}))) AS near_marker "
    "FROM unknown u LEFT JOIN n ON n.sheet_id = u.sheet_id GROUP BY u.header"
)

CONSOLIDATION_SUMMARY = _with(CLEAN_CTE, report_sql()) + (
    "SELECT (SELECT count(*) FROM sheets) AS n_sheets, "
    "(SELECT count(*) FROM sheet_status WHERE status = 'valid') AS n_valid_sheets, "
    "(SELECT count(*) FROM sheet_status WHERE status = 'conflict') AS n_conflict_sheets, "
    "(SELECT count(*) FROM sheet_rows) AS n_source_rows, (SELECT count(*) FROM clean) AS n_conformed_rows, "
    "(SELECT count(*) FROM kept_orders) AS n_order_rows, (SELECT count(*) FROM kept_people) AS n_person_rows, "
    "(SELECT count(*) FROM orders) AS n_orders, (SELECT count(*) FROM people) AS n_people, "
    "(SELECT count(*) FROM report) AS n_report"
)

# Files compared by their whole content, as one value per path.
DUPLICATE_UPLOADS = """
WITH sheet_content AS (
  SELECT s.path, s.sheet_idx, s.sheet_name, s.headers,
         list({'row_idx': r.row_idx, 'cells': r.cells} ORDER BY r.row_idx) FILTER (WHERE r.row_idx IS NOT NULL) AS rows
  FROM sheets s LEFT JOIN sheet_rows r ON r.sheet_id = s.sheet_id
  GROUP BY s.path, s.sheet_idx, s.sheet_name, s.headers
),
files AS (
  SELECT c.path, list({'sheet_idx': c.sheet_idx, 'sheet_name': c.sheet_name, 'headers': c.headers,
                       'rows': coalesce(c.rows, [])} ORDER BY c.sheet_idx) AS content,
         (SELECT min(arrived_at) FROM sheets x WHERE x.path = c.path) AS arrived_at
  FROM sheet_content c GROUP BY c.path
),
grouped AS (
  SELECT path, content, arrived_at,
         first(path ORDER BY arrived_at, path) OVER (PARTITION BY content) AS original_path,
         count(*) OVER (PARTITION BY content) AS n
  FROM files
)
SELECT path, original_path FROM grouped WHERE n > 1 AND path <> original_path
"""

QUARANTINE_SHEETS = _with(CONFORMED_CTE) + (
    "SELECT s.sheet_id, s.path, s.sheet_idx, s.sheet_name, s.status AS reason, x.headers "
    "FROM sheet_status s JOIN sheets x ON x.sheet_id = s.sheet_id WHERE s.status <> 'valid'"
)

RESULTS_BY_SITE = _with(CLEAN_CTE, report_sql()) + (
    "SELECT site, result, count(*) AS n_orders FROM report GROUP BY site, result"
)

PERSON_DIRECTORY = _with(CLEAN_CTE, report_sql()) + (
    "SELECT p.first_name, p.last_name, p.dob, p.phone, p.email, "
    "(SELECT count(*) FROM report r WHERE r.first_name = p.first_name AND r.last_name = p.last_name) "
    "AS n_report_orders, "
    "(SELECT count(DISTINCT c.dob) FROM clean c WHERE c.first_name = p.first_name AND c.last_name = p.last_name) "
    "AS n_dobs FROM people p"
)
