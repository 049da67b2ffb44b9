-- The users of the fraud fact.
SELECT DISTINCT user_id FROM {{stg_fraud_latest}} WHERE user_id IS NOT NULL
