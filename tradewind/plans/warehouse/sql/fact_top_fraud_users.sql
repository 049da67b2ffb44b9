-- The five users with the highest amount in the fraud fact.
WITH users AS (
    SELECT user_id, count(*) AS alert_count, sum(amount::DECIMAL(26, 2))::DOUBLE AS total_fraud
    FROM {{stg_fraud_latest}} GROUP BY user_id
)
SELECT (row_number() OVER (ORDER BY total_fraud DESC NULLS LAST, user_id NULLS FIRST))::INTEGER AS rank_no, *
FROM users QUALIFY rank_no <= 5
