-- The fraud fact after three runs, each of which upserts only what is newer than the table.
WITH seen AS (SELECT *, unnest(range(first_run, 4))::INTEGER AS run_no FROM {{raw_fraud}}),
staged AS (
    SELECT * EXCLUDE (record_id, landed_at, first_run) FROM seen
    QUALIFY row_number() OVER (PARTITION BY run_no, alert_id ORDER BY alert_time DESC NULLS LAST, record_id DESC) = 1
),
one AS (FROM staged WHERE run_no = 1),
two AS (FROM one UNION ALL FROM staged WHERE run_no = 2 AND alert_time > (SELECT max(alert_time) FROM one)),
three AS (FROM two UNION ALL FROM staged WHERE run_no = 3 AND alert_time > (SELECT max(alert_time) FROM two))
FROM three QUALIFY alert_id IS NULL OR run_no = max(run_no) OVER (PARTITION BY alert_id)
