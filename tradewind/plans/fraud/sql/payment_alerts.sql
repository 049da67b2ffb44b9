-- Every payment event that breaks a limit, with the first rule that it breaks.
WITH judged AS (
    SELECT *, amount > 50000 AND account_age_days < 7 AS new_account,
           format('Rs.{:,}', round_even(amount, 0)::BIGINT) AS shown
    FROM payment_events
    WHERE status IN ('initiated', 'success') AND account_age_days IS NOT NULL AND user_id IS NOT NULL
      AND payment_id IS NOT NULL
)
SELECT *, 'alert-' || payment_id AS alert_id, if(new_account, 'HIGH', 'MEDIUM') AS severity,
       if(new_account, 'new_account_large_payment', 'very_large_payment') AS rule,
       if(new_account, 'account age=' || account_age_days || ' days, amount=' || shown,
          'amount=' || shown || ' exceeds threshold') AS detail
FROM judged WHERE new_account OR amount > 200000
