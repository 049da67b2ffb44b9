-- Per product, the users who viewed it, then carted it, then ordered it.
WITH viewed AS (
    SELECT user_id, product_id, min(event_ts) AS viewed_at
    FROM behavior_events WHERE action = 'view' AND product_id IS NOT NULL GROUP BY user_id, product_id
),
carted AS (
    SELECT *, (SELECT min(event_ts) FROM behavior_events cart
               WHERE cart.user_id = viewed.user_id AND cart.product_id = viewed.product_id
                 AND action = 'add_to_cart' AND event_ts >= viewed_at) AS carted_at
    FROM viewed
),
ordered AS (
    SELECT *, (SELECT min(event_ts) FROM order_events placed
               WHERE placed.user_id = carted.user_id AND placed.product_id = carted.product_id
                 AND status = 'placed' AND event_ts >= carted_at) AS ordered_at
    FROM carted
)
SELECT product_id, count(*) AS viewers, count(carted_at) AS carters, count(ordered_at) AS buyers,
       100 * buyers / viewers AS conversion_pct
FROM ordered GROUP BY product_id
