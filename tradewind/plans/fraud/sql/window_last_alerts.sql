-- The three most recent alerts of every ten-second window.
SELECT time_bucket(INTERVAL 10 SECOND, event_ts) AS window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY event_ts DESC, event_id DESC))::INTEGER AS rank_no,
       event_id, rule, severity, user_id, amount, count(*) OVER (PARTITION BY window_start) AS window_alerts
FROM {{payment_alerts}} QUALIFY rank_no <= 3
