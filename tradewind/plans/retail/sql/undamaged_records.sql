-- The records of those files that have no malformed record.
FROM {{checked_lines}} WHERE line_no <> 1 QUALIFY bool_and(well_formed) OVER (PARTITION BY file_kind, file_name)
