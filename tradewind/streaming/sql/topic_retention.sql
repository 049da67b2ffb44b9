-- What each topic keeps and loses when the log is expired on 2025-04-10 at noon.
WITH judged AS (
    SELECT *, CASE WHEN topic IN ('shop.orders', 'shop.payments') THEN 90 ELSE 30 END AS retention_days,
           appended_at >= TIMESTAMP '2025-04-10 12:00:00' - to_days(retention_days) AS kept
    FROM topic_messages
)
SELECT topic, retention_days, count(*) FILTER (kept) AS kept_messages, count(*) FILTER (NOT kept) AS expired_messages,
       min(appended_at) FILTER (kept) AS oldest_kept
FROM judged GROUP BY topic, retention_days
