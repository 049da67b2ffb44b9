-- The fraud fact after three runs that look back 24 hours and replace only earlier rows.
WITH seen AS (
    SELECT *, unnest(range(first_run, 4))::INTEGER AS run_no
    FROM {{raw_fraud}} WHERE alert_id IS NOT NULL AND alert_time IS NOT NULL
),
staged AS (
    SELECT * EXCLUDE (record_id, landed_at, first_run) FROM seen
    QUALIFY row_number() OVER (PARTITION BY run_no, alert_id ORDER BY alert_time DESC, record_id DESC) = 1
),
one AS (FROM staged WHERE run_no = 1),
two AS (
    FROM one UNION ALL
    FROM staged WHERE run_no = 2 AND coalesce(alert_time > (SELECT max(alert_time) FROM one) - INTERVAL 24 HOUR, true)
),
three AS (
    FROM two UNION ALL
    FROM staged WHERE run_no = 3 AND coalesce(alert_time > (SELECT max(alert_time) FROM two) - INTERVAL 24 HOUR, true)
)
FROM three QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY alert_time DESC, run_no) = 1
