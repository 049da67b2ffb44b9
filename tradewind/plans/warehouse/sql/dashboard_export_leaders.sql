-- The ten products and ten warehouses that the exported summaries name most often as leaders.
WITH leaders AS (
    SELECT 'product' AS board, top_product AS leader FROM {{raw_analytics}}
    UNION ALL
    SELECT 'warehouse', top_warehouse FROM {{raw_inventory}}
)
SELECT board, (row_number() OVER (PARTITION BY board ORDER BY count(*) DESC, leader))::INTEGER AS rank_no, leader,
       count(*) AS windows_as_top
FROM leaders WHERE leader IS NOT NULL GROUP BY board, leader QUALIFY rank_no <= 10
