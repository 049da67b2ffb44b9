-- The first of three runs at which each user was in the dimension.
WITH runs AS (
    SELECT *, unnest(['2025-02-05', '2025-02-07', '2025-02-12']::TIMESTAMP[]) AS run_time FROM {{raw_fraud}}
),
staged AS (
    FROM runs WHERE landed_at < run_time
    QUALIFY row_number() OVER (PARTITION BY run_time, alert_id ORDER BY alert_time DESC NULLS LAST, record_id DESC) = 1
)
SELECT user_id, md5(user_id || '|' || strftime(min(run_time), '%Y-%m-%d %H:%M:%S.%g')) AS scd_id,
       min(run_time) AS updated_at, min(run_time) AS valid_from, NULL::TIMESTAMP AS valid_to
FROM staged WHERE user_id IS NOT NULL GROUP BY user_id
