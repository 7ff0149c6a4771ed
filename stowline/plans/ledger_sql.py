"""DuckDB queries for :mod:`stowline.plans.ledger`."""

from stowline.plans.inputs_sql import LEDGER_CTES, REPORTS_CTES

_DURATION_EXPR = "coalesce(completed_at, failed_at, 1751328000) - coalesce(started_at, submitted_at) AS duration"

LEDGER_UPSERT = f"""
WITH {LEDGER_CTES}
SELECT job_key, load_id, source_uri, graph_uri, rdf_format, file_path, dataset, stage, status, submitted_at,
    started_at, completed_at, failed_at, total_records, loaded_records, error_details, errors
FROM ledger
"""

LEDGER_REFRESH = f"""
WITH {LEDGER_CTES}, {REPORTS_CTES},
news AS (SELECT *, floor(epoch(polled_at))::BIGINT AS seen_at FROM current_reports)
SELECT job_key, j.load_id, coalesce(job_status, j.status) AS status,
    CASE WHEN job_status = 'running' AND coalesce(started_at, 0) = 0 THEN seen_at ELSE started_at END AS started_at,
    CASE WHEN job_status = 'completed' AND coalesce(completed_at, 0) = 0 THEN seen_at ELSE completed_at END
    AS completed_at,
    CASE WHEN job_status = 'failed' AND coalesce(failed_at, 0) = 0 THEN seen_at ELSE failed_at END AS failed_at,
    coalesce(n.total_records, j.total_records) AS total_records,
    coalesce(n.loaded_records, j.loaded_records) AS loaded_records,
    CASE WHEN job_status = 'failed' AND n.error_details <> '' THEN n.error_details ELSE j.error_details END
    AS error_details,
    n.load_id IS NOT NULL AS refreshed
FROM ledger j
LEFT JOIN news n ON n.load_id = j.load_id AND j.status IN ('queued', 'running', 'LOAD_IN_QUEUE', 'LOAD_IN_PROGRESS')
"""

LEDGER_CLEANUP = f"""
WITH {LEDGER_CTES}
SELECT job_key, load_id, status, coalesce(completed_at, failed_at, submitted_at) AS job_time
FROM ledger WHERE job_time = 0 OR job_time >= 1748736000
"""

LEDGER_EXPORT_COMPLETED = f"""
WITH {LEDGER_CTES}
SELECT job_key, load_id, source_uri, coalesce(graph_uri, '') AS graph_uri, status, {_DURATION_EXPR}
FROM ledger WHERE status = 'completed'
"""

ACTIVE_JOB_PROGRESS = f"""
WITH {LEDGER_CTES}
SELECT job_key, load_id, status,
    coalesce(trunc(loaded_records::DOUBLE / nullif(total_records, 0) * 100), 0)::BIGINT AS progress_percent, {_DURATION_EXPR}
FROM ledger WHERE status IN ('queued', 'running', 'LOAD_IN_QUEUE', 'LOAD_IN_PROGRESS')
"""

JOB_STATUS_COUNTS = f"WITH {LEDGER_CTES} SELECT status, count(*) AS job_count FROM ledger GROUP BY status"

FAILED_JOB_REPORT = f"""
WITH {LEDGER_CTES}
SELECT job_key, load_id, dataset, file_path, failed_at, errors.code AS error_code, error_details
FROM ledger WHERE status = 'failed'
"""

LOAD_RETRY_HISTORY = f"""
WITH {LEDGER_CTES},
attempts AS (
    SELECT job_key, min(write_id) AS begun, arg_max(status, write_id) AS status
    FROM writes WHERE NOT removed GROUP BY job_key, load_id
),
judged AS (
    SELECT *, bool_or(status = 'completed')
        OVER (PARTITION BY job_key ORDER BY begun ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_needless
    FROM attempts
)
SELECT job_key, count(*) AS attempt_count, count(*) FILTER (status = 'failed') AS failed_count,
    count(*) FILTER (is_needless) AS needless_count, arg_max(status, begun) AS last_status
FROM judged GROUP BY job_key HAVING count(*) > 1
"""

# Ground-truth labels for the duration and failure models.
LOG_RUN_TIMES = f"""
WITH {LEDGER_CTES}
SELECT job_key, submitted_at, ln(completed_at - started_at) AS outcome FROM ledger
WHERE status = 'completed' AND total_records > 0 AND completed_at > started_at
"""

FAILURE_OUTCOMES = f"""
WITH {LEDGER_CTES}
SELECT job_key, submitted_at, (status = 'failed')::INT AS outcome FROM ledger WHERE status IN ('completed', 'failed')
"""

LOAD_CANCEL = f"""
WITH {LEDGER_CTES}, {REPORTS_CTES},
in_flight AS (FROM ledger WHERE status IN ('submitted', 'queued', 'running', 'LOAD_IN_QUEUE', 'LOAD_IN_PROGRESS'))
SELECT job_key, load_id, r.endpoint,
    CASE WHEN r.poll_id IS NULL THEN 'unknown'
         WHEN r.status IN ('LOAD_NOT_STARTED', 'LOAD_IN_QUEUE', 'LOAD_IN_PROGRESS') THEN 'cancelled'
         ELSE 'refused' END AS outcome,
    CASE WHEN outcome = 'cancelled' THEN 'LOAD_CANCELLED_BY_USER' ELSE j.status END AS status
FROM in_flight j LEFT JOIN current_reports r USING (load_id)
WHERE load_id IN (SELECT load_id FROM in_flight WHERE submitted_at <> 0 AND submitted_at < 1751328000 - 3600)
"""
