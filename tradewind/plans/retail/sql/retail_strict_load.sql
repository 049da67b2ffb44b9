-- The ledger of uploaded seller and location files.
WITH files AS (
    SELECT file_kind, file_name, count(*) FILTER (line_no <> 1) AS records,
           count(*) FILTER (line_no <> 1 AND NOT well_formed) AS bad_records,
           min(line_no) FILTER (line_no <> 1 AND NOT well_formed) AS first_bad_line
    FROM {{checked_lines}} WHERE file_kind IN ('sellers', 'geolocation') GROUP BY file_kind, file_name
)
SELECT file_kind, file_name, if(bad_records > 0, 'failed', 'loaded') AS status, records, bad_records,
       if(bad_records > 0, 0, records) AS loaded_rows, first_bad_line
FROM files
