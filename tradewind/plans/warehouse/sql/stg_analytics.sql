-- The staged traffic summaries.
SELECT * EXCLUDE (record_id, first_run) FROM {{raw_analytics}}
