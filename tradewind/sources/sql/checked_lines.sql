-- Every landed line with its fields f, and whether it is a well-formed record.
WITH layouts(file_kind, types) AS (
    VALUES ('analytics_summary', 'time long text text text long double double long long long'),
           ('inventory_summary', 'time long long long long double text text text long long long'),
           ('fraud_alerts', 'time text text text text text text double text'),
           ('sellers', 'text int text text'),
           ('geolocation', 'int double double text text')
),
split AS (
    SELECT csv_records.*, string_split(types, ' ') AS types,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda raw: nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, ''))
           END AS f
    FROM csv_records JOIN layouts USING (file_kind)
)
SELECT *, coalesce(line_no <> 1 AND len(f) = len(types) AND list_bool_and(list_transform(f, lambda field, i:
    field IS NULL OR CASE types[i]
        WHEN 'int' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INTEGER) IS NOT NULL
        WHEN 'long' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'double' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
        WHEN 'time' THEN regexp_full_match(field, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                         AND try_cast(field AS TIMESTAMP) IS NOT NULL
        ELSE true
    END)), false) AS well_formed
FROM split
