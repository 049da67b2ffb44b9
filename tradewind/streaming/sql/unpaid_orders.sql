-- Placed orders without a successful payment by one hour after the placement.
SELECT placed.order_id, placed.event_ts AS placed_at, placed.user_id, order_total,
       count(DISTINCT paid.event_id) FILTER (paid.status = 'failed') AS failed_payments
FROM {{placements}} placed
LEFT JOIN payment_events paid ON paid.order_id = placed.order_id AND paid.event_ts <= placed.event_ts + INTERVAL 1 HOUR
GROUP BY ALL HAVING count(*) FILTER (paid.status = 'success') = 0
