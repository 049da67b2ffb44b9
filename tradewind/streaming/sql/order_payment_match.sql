-- Every placed event with each payment event of its order that follows within an hour.
SELECT DISTINCT placed.event_id AS order_event_id, paid.event_id AS payment_event_id, order_id,
       paid.status AS payment_status, order_total, amount,
       (epoch_us(paid.event_ts) - epoch_us(placed.event_ts)) / 1e6 AS delay_seconds,
       placed.user_id = paid.user_id AS same_user
FROM order_events placed JOIN payment_events paid USING (order_id)
WHERE placed.status = 'placed' AND delay_seconds BETWEEN 0 AND 3600
