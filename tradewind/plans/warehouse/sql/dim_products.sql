-- The leading products and categories of both summary facts.
SELECT top_product, top_category FROM {{fct_analytics}}
UNION
SELECT top_product, top_category FROM {{fct_inventory}}
