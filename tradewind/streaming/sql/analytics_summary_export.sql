-- The exported traffic summaries.
SELECT window_start + INTERVAL 10 SECOND AS window_end, * EXCLUDE (window_start) FROM {{analytics_windows}}
