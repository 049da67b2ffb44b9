-- The failures of the warehouse's eight declared tests.
WITH fraud AS {{stg_fraud_latest}},
users AS {{dim_users}},
results(table_name, column_name, test_name, failures) AS (
    SELECT 'fct_analytics', 'event_time', 'not_null', count(*) - count(event_time) FROM {{fct_analytics}}
    UNION ALL
    SELECT 'fct_inventory', 'inventory_time', 'not_null', count(*) - count(inventory_time) FROM {{fct_inventory}}
    UNION ALL
    SELECT 'fct_fraud', 'alert_id', 'not_null', count(*) - count(alert_id) FROM fraud
    UNION ALL
    SELECT 'fct_fraud', 'user_id', 'not_null', count(*) - count(user_id) FROM fraud
    UNION ALL
    SELECT 'dim_users', 'user_id', 'not_null', count(*) - count(user_id) FROM users
    UNION ALL
    SELECT 'dim_users', 'user_id', 'unique', count(*) FROM (SELECT 1 FROM users GROUP BY user_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'dim_products', 'top_product', 'not_null', count(*) - count(top_product) FROM {{dim_products}}
    UNION ALL
    SELECT 'dim_warehouses', 'top_warehouse', 'not_null', count(*) - count(top_warehouse) FROM {{dim_warehouses}}
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
