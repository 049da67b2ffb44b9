-- All well-formed records. The replayed runs see those landed before 2025-02-05, before 2025-02-07, and all.
SELECT *, CASE WHEN landed_at < '2025-02-05' THEN 1 WHEN landed_at < '2025-02-07' THEN 2 ELSE 3 END AS first_run
FROM {{checked_lines}} WHERE well_formed
