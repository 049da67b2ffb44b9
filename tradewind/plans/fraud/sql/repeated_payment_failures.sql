-- Orders with at least two failed payments.
WITH outcomes AS (
    SELECT *, row_number() OVER attempts AS position, lead(event_ts) OVER attempts AS next_at,
           position - row_number() OVER (PARTITION BY order_id, status ORDER BY event_ts, event_id) AS run
    FROM (SELECT DISTINCT * FROM payment_events WHERE status IN ('failed', 'success'))
    WINDOW attempts AS (PARTITION BY order_id ORDER BY event_ts, event_id)
),
failed AS (SELECT *, count(*) OVER (PARTITION BY order_id, run) AS run_length FROM outcomes WHERE status = 'failed')
SELECT order_id, count(*) AS failures, max(run_length) AS longest_run, min(event_ts) AS first_failed_at,
       list(next_at ORDER BY position)[-1] AS recovered_at
FROM failed GROUP BY order_id HAVING count(*) >= 2
