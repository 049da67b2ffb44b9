-- Each consumer's accepted and refused messages.
WITH totals AS (
    SELECT unnest(['analytics', 'inventory', 'fraud']) AS consumer_group,
           unnest([count(*) FILTER (analytics), count(*) FILTER (inventory), count(*) FILTER (fraud)]) AS processed,
           unnest([count(analytics), count(inventory), count(fraud)]) AS handled
    FROM {{consumer_verdicts}}
)
SELECT consumer_group, processed, handled - processed AS errors, if(errors = 0, 'ok', 'warn') AS health,
       if(consumer_group = 'fraud', (SELECT count(*) FROM {{fraud_consumer}}), 0) AS alerts_raised
FROM totals
