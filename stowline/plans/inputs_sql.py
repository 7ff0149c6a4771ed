"""Common table expressions (CTEs) shared by the DuckDB query modules."""

LEDGER_CTES = """
writes AS (SELECT DISTINCT *, source_uri || '|' || coalesce(graph_uri, 'default') AS job_key FROM ledger_writes),
ledger AS (
    SELECT * FROM writes
    QUALIFY row_number() OVER (PARTITION BY job_key ORDER BY write_id DESC) = 1 AND NOT removed
)"""


def _json_field_sql(path: str, *json_types: str) -> str:
    types = ", ".join(f"'{name}'" for name in json_types)
    return f"CASE WHEN json_type(overall, '$.{path}') IN ({types}) THEN json_extract_string(overall, '$.{path}') END"


def _text(path: str) -> str:
    return _json_field_sql(path, "VARCHAR")


def _json_integer_sql(path: str) -> str:
    return f"try_cast({_json_field_sql(path, 'BIGINT', 'UBIGINT')} AS BIGINT)"


REPORTS_CTES = rf"""
answers AS (
    SELECT *, CASE WHEN json_valid(response_json) THEN json_extract(response_json, '$.payload.overallStatus') END
              AS overall
    FROM (SELECT DISTINCT * FROM status_polls)
),
polls AS (
    SELECT poll_id, endpoint, load_id, polled_at, coalesce(json_type(overall) = 'OBJECT', false) AS is_report,
        {_text("status")} AS status, {_text("fullUri")} AS full_uri, {_text("errorDetails")} AS error_details,
        {_text("errors.code")} AS error_code, {_text("errors.message")} AS error_message,
        {_json_integer_sql("totalRecords")} AS total_records, {_json_integer_sql("loadedRecords")} AS loaded_records,
        {_json_integer_sql("totalDuplicates")} AS duplicates, {_json_integer_sql("totalTimeSpent")} AS time_spent,
        {_json_integer_sql("parsingErrors")} AS parsing_errors, {_json_integer_sql("insertErrors")} AS insert_errors,
        CASE WHEN {_json_integer_sql("startTime")} BETWEEN 1 AND 9223372036854 THEN to_timestamp({_json_integer_sql("startTime")})
             WHEN regexp_full_match({_text("startTime")}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z')
             THEN try_cast({_text("startTime")} AS TIMESTAMPTZ) END AS start_time
    FROM answers
),
reports AS (
    SELECT *, CASE status WHEN 'LOAD_COMPLETED' THEN 'completed' WHEN 'LOAD_FAILED' THEN 'failed'
                          WHEN 'LOAD_IN_PROGRESS' THEN 'running' WHEN 'LOAD_IN_QUEUE' THEN 'queued'
                          ELSE coalesce(status, 'UNKNOWN') END AS job_status
    FROM polls WHERE is_report
),
current_reports AS (
    SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY polled_at DESC, poll_id DESC) = 1
)"""

_IRI_PATTERN = r'<[^<>"\x00-\x20]*>'
_NODE_PATTERN = rf"{_IRI_PATTERN}|_:[A-Za-z0-9_-]+"
_LITERAL_PATTERN = (
    r'"(?:[^"\\]|\\[tbnrf"\x27\\]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*"'
    rf"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^{_IRI_PATTERN})?"
)
_STATEMENT_PATTERN = r"[ \t\r]*".join(
    [
        "(?s)^",
        f"({_NODE_PATTERN})",
        f"({_IRI_PATTERN})",
        f"({_NODE_PATTERN}|{_LITERAL_PATTERN})",
        f"({_NODE_PATTERN})?",
        r"\.",
        "(?:#.*)?$",
    ]
)


def _resolve_iri_sql(term: str) -> str:
    return f"""CASE WHEN starts_with({term}, '<') AND NOT regexp_matches({term}, '^<[A-Za-z][A-Za-z0-9+.-]*:')
               THEN '<http://base.example/' || substr({term}, 2) ELSE nullif({term}, '') END"""


STATEMENTS_CTES = rf"""
matched AS (
    SELECT *, regexp_extract(line_text, '{_STATEMENT_PATTERN}', ['s', 'p', 'o', 'g']) AS m
    FROM rdf_lines WHERE NOT regexp_matches(line_text, '^[ \t\r]*(#|$)')
),
scanned AS (
    SELECT file_id, line_no, dataset, dump_no, coalesce(m.s <> '', false) AS is_valid,
        {_resolve_iri_sql("m.s")} AS subj, {_resolve_iri_sql("m.p")} AS pred, {_resolve_iri_sql("m.o")} AS obj,
        {_resolve_iri_sql("m.g")} AS graph_term
    FROM matched
),
statements AS (SELECT * FROM scanned WHERE is_valid),
triples AS (SELECT DISTINCT subj, pred, obj FROM statements)"""
