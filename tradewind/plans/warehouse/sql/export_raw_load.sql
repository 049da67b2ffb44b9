-- The ledger of exported files.
SELECT file_kind, file_name, count(*) FILTER (well_formed) AS loaded_rows,
       count(*) FILTER (line_no <> 1 AND NOT well_formed) AS rejected_rows,
       min(line_no) FILTER (line_no <> 1 AND NOT well_formed) AS first_bad_line,
       min(try_cast(f[1] AS TIMESTAMP)) FILTER (well_formed) AS min_time,
       max(try_cast(f[1] AS TIMESTAMP)) FILTER (well_formed) AS max_time
FROM {{checked_lines}} WHERE file_kind IN ('analytics_summary', 'inventory_summary', 'fraud_alerts')
GROUP BY file_kind, file_name
