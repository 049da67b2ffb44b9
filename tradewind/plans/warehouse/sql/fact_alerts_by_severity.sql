-- The fraud fact's alerts by severity.
SELECT severity, count(*) AS alert_count FROM {{stg_fraud_latest}} GROUP BY severity
