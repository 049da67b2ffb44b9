-- The five users with the highest alerted amount.
WITH users AS (
    SELECT user_id, count(*) AS alert_count, sum(amount::DECIMAL(26, 2))::DOUBLE AS total_fraud
    FROM {{latest_payment_alerts}} GROUP BY user_id
)
SELECT (row_number() OVER (ORDER BY total_fraud DESC, user_id))::INTEGER AS rank_no, * FROM users QUALIFY rank_no <= 5
