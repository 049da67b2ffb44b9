-- One alert for every payment event and every rule that it breaks.
WITH payments AS (
    SELECT *, format('Rs.{:,}', round_even(amount, 0)::BIGINT) AS shown
    FROM payment_events WHERE user_id || payment_id || amount || account_age_days IS NOT NULL
),
alerts AS (
    SELECT *, 'new_account_large_payment' AS rule, 'HIGH' AS severity,
           'account age=' || account_age_days || ' days, amount=' || shown AS detail
    FROM payments WHERE status IN ('initiated', 'success') AND amount > 50000 AND account_age_days < 7
    UNION ALL
    SELECT *, 'very_large_payment', 'MEDIUM', 'amount=' || shown || ' exceeds threshold'
    FROM payments WHERE status IN ('initiated', 'success') AND amount > 200000
    UNION ALL
    SELECT *, 'failed_payment', 'LOW', 'payment failed via ' || coalesce(payment_method, 'unknown')
    FROM payments WHERE status = 'failed'
)
SELECT event_id, 'alert-' || payment_id AS alert_id, rule, severity, user_id, order_id, amount, detail FROM alerts
