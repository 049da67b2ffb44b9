-- The traffic report of every ten-second window of arrival.
WITH accepted AS (FROM {{consumer_verdicts}} WHERE analytics),
items AS (
    SELECT window_start, unnest(['action', 'product', 'category', 'device', 'country']) AS dimension,
           unnest([action, product_id, category, device, country]) AS item, NULL::DOUBLE AS order_total
    FROM accepted WHERE topic = 'shop.user.behavior'
    UNION ALL
    SELECT window_start, 'status', status, order_total FROM accepted WHERE topic = 'shop.orders'
),
entries AS (
    SELECT window_start, dimension, count(*) AS n, sum(order_total) AS revenue, item || '=' || count(*) AS entry,
           row_number() OVER (PARTITION BY window_start, dimension ORDER BY count(*) DESC, item) AS place
    FROM items GROUP BY window_start, dimension, item
)
SELECT window_start, coalesce(sum(n) FILTER (dimension = 'action'), 0)::BIGINT AS behavior_events,
       coalesce(string_agg(entry, '  ' ORDER BY place) FILTER (dimension = 'action'), 'none') AS actions,
       coalesce(string_agg(entry, '  ' ORDER BY place) FILTER (dimension = 'product' AND place <= 5), 'none')
           AS top_products,
       coalesce(string_agg(entry, '  ' ORDER BY place) FILTER (dimension = 'category' AND place <= 3), 'none')
           AS top_categories,
       coalesce(string_agg(entry, '  ' ORDER BY place) FILTER (dimension = 'device'), 'none') AS devices,
       coalesce(string_agg(entry, '  ' ORDER BY place) FILTER (dimension = 'country' AND place <= 3), 'none')
           AS top_countries,
       coalesce(sum(n) FILTER (dimension = 'status'), 0)::BIGINT AS order_events,
       coalesce(string_agg(entry, '  ' ORDER BY place) FILTER (dimension = 'status'), 'none') AS statuses,
       sum(revenue) / order_events AS avg_order_value, sum(revenue) AS total_revenue
FROM entries GROUP BY window_start
