-- Order events that do not follow from the event before them.
WITH steps AS (
    SELECT *, lag(status) OVER life AS previous_status, lag(stage) OVER life AS previous_stage
    FROM {{staged_events}} WINDOW life AS (PARTITION BY order_id ORDER BY event_ts, stage, event_id)
)
SELECT event_id, order_id, event_ts, previous_status, status,
       CASE WHEN previous_status IS NULL AND status <> 'placed' THEN 'no_placement'
            WHEN status = previous_status THEN 'repeat'
            WHEN previous_status IN ('returned', 'cancelled') THEN 'after_end'
            WHEN previous_status = 'delivered' AND status = 'cancelled' THEN 'after_end'
            WHEN stage < previous_stage THEN 'backward'
            WHEN status <> 'cancelled' AND stage > previous_stage + 1 THEN 'skip' END AS violation
FROM steps WHERE violation IS NOT NULL
