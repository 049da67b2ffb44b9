-- The fully rebuilt analytics fact.
SELECT * FROM {{raw_analytics}} QUALIFY row_number() OVER (PARTITION BY event_time ORDER BY record_id DESC) = 1
