-- The inventory fact after three runs that merge on the order count alone.
WITH seen AS (SELECT *, unnest(range(first_run, 4))::INTEGER AS run_no FROM {{raw_inventory}}),
staged AS (
    SELECT * EXCLUDE (record_id, first_run) FROM seen
    QUALIFY row_number() OVER (PARTITION BY run_no, order_events
                               ORDER BY inventory_time DESC NULLS LAST, record_id DESC) = 1
),
one AS (FROM staged WHERE run_no = 1),
two AS (FROM one UNION ALL FROM staged WHERE run_no = 2 AND inventory_time > (SELECT max(inventory_time) FROM one)),
three AS (FROM two UNION ALL FROM staged WHERE run_no = 3 AND inventory_time > (SELECT max(inventory_time) FROM two))
FROM three QUALIFY order_events IS NULL OR run_no = max(run_no) OVER (PARTITION BY order_events)
