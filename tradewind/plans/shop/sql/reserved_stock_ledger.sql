-- Units reserved and released per warehouse, product and day, with the running balance.
WITH reservations AS (
    SELECT *, (SELECT min(later.event_ts) FROM order_events later
               WHERE later.order_id = placed.order_id AND later.status IN ('delivered', 'cancelled')
                 AND later.event_ts >= placed.event_ts) AS released_at
    FROM {{placements}} placed WHERE quantity > 0 AND warehouse_id IS NOT NULL AND product_id IS NOT NULL
),
movements AS (
    SELECT warehouse_id, product_id, event_ts::DATE AS event_day, quantity AS reserved, 0 AS released FROM reservations
    UNION ALL
    SELECT warehouse_id, product_id, released_at::DATE, 0, quantity FROM reservations WHERE released_at IS NOT NULL
)
SELECT warehouse_id, product_id, event_day, sum(reserved)::BIGINT AS units_reserved,
       sum(released)::BIGINT AS units_released,
       (sum(sum(reserved - released)) OVER (PARTITION BY warehouse_id, product_id ORDER BY event_day))::BIGINT
           AS units_open
FROM movements GROUP BY warehouse_id, product_id, event_day
