-- The rows in each of the warehouse's nine tables.
SELECT 'raw_analytics' AS table_name, count(*) AS row_count FROM {{raw_analytics}}
UNION ALL SELECT 'raw_inventory', count(*) FROM {{raw_inventory}}
UNION ALL SELECT 'raw_fraud', count(*) FROM {{raw_fraud}}
UNION ALL SELECT 'fct_analytics', count(*) FROM {{fct_analytics}}
UNION ALL SELECT 'fct_inventory', count(*) FROM {{fct_inventory}}
UNION ALL SELECT 'fct_fraud', count(*) FROM {{stg_fraud_latest}}
UNION ALL SELECT 'dim_users', count(*) FROM {{dim_users}}
UNION ALL SELECT 'dim_products', count(*) FROM {{dim_products}}
UNION ALL SELECT 'dim_warehouses', count(*) FROM {{dim_warehouses}}
