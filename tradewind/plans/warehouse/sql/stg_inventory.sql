-- The staged stock summaries.
SELECT * EXCLUDE (record_id, first_run) FROM {{raw_inventory}}
