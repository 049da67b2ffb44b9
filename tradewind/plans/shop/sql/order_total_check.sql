-- Order events whose total is not unit price times quantity.
WITH priced AS (
    SELECT DISTINCT *, round(unit_price * 100)::HUGEINT * quantity AS due, round(order_total * 100)::HUGEINT AS stated
    FROM order_events
)
SELECT event_id, order_id,
       CASE WHEN quantity IS NULL OR unit_price IS NULL OR order_total IS NULL THEN 'missing_value'
            WHEN quantity <= 0 THEN 'bad_quantity'
            WHEN stated <> due THEN 'wrong_total' END AS problem,
       order_total, due / 100 AS expected_total, (stated - due) / 100 AS difference
FROM priced WHERE problem IS NOT NULL
