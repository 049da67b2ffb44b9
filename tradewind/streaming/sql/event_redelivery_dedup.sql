-- Each payment event once.
SELECT DISTINCT * FROM payment_events
