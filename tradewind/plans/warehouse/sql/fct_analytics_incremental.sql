-- The analytics fact after three runs, each of which adds only what is newer than the table.
WITH seen AS (SELECT *, unnest(range(first_run, 4))::INTEGER AS run_no FROM {{raw_analytics}}),
staged AS (
    SELECT * EXCLUDE (record_id, first_run) FROM seen
    QUALIFY row_number() OVER (PARTITION BY run_no, event_time ORDER BY record_id DESC) = 1
),
one AS (FROM staged WHERE run_no = 1),
two AS (FROM one UNION ALL FROM staged WHERE run_no = 2 AND event_time > (SELECT max(event_time) FROM one))
FROM two UNION ALL FROM staged WHERE run_no = 3 AND event_time > (SELECT max(event_time) FROM two)
