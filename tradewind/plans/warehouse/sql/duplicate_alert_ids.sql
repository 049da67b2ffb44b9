-- The alert ids that more than one raw record has.
SELECT alert_id, count(*) AS n_records, min(alert_time) AS first_time, max(alert_time) AS last_time
FROM {{raw_fraud}} WHERE alert_id IS NOT NULL GROUP BY alert_id HAVING count(*) > 1
