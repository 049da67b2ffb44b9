-- The alerts that payment messages raise.
WITH payments AS (
    SELECT *, amount > 50000 AND account_age_days < 7 AS new_account,
           format('Rs.{:,}', round_even(amount, 0)::BIGINT) AS shown
    FROM {{consumer_verdicts}} WHERE fraud AND topic = 'shop.payments' AND status IN ('initiated', 'success')
)
SELECT message_id, 'alert-' || payment_id AS alert_id, appended_at AS raised_at,
       if(new_account, 'new_account_large_payment', 'very_large_payment') AS rule,
       if(new_account, 'HIGH', 'MEDIUM') AS severity, user_id, payment_id, order_id, amount,
       if(new_account, 'account age=' || account_age_days || ' days, amount=' || shown,
          'amount=' || shown || ' exceeds threshold') AS detail
FROM payments WHERE new_account OR amount > 200000
