-- The exported stock summaries.
SELECT window_start + INTERVAL 10 SECOND AS window_end, * EXCLUDE (window_start) FROM {{inventory_windows}}
