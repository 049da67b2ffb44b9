-- Each user's events, cut at pauses of more than thirty minutes.
WITH marked AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) > INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM behavior_events)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no FROM marked
)
SELECT user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS event_count,
       count(*) FILTER (action = 'add_to_cart') AS cart_adds
FROM numbered GROUP BY user_id, session_no
