-- The leading warehouses of the inventory fact.
SELECT DISTINCT top_warehouse FROM {{fct_inventory}}
