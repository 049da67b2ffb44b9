-- The ten products and ten warehouses that led the most windows.
WITH leaders AS (
    SELECT 'product' AS board, top_product AS leader FROM {{analytics_windows}} WHERE behavior_events > 0
    UNION ALL
    SELECT 'warehouse', top_warehouse FROM {{inventory_windows}}
)
SELECT board, (row_number() OVER (PARTITION BY board ORDER BY count(*) DESC, leader))::INTEGER AS rank_no, leader,
       count(*) AS windows_as_top
FROM leaders GROUP BY board, leader QUALIFY rank_no <= 10
