-- What every review said on 2024-07-01 at 02:00.
SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY valid_from) AS version_no,
       count(*) OVER (PARTITION BY review_id) AS versions
FROM {{retail_review_history}}
QUALIFY valid_from <= '2024-07-01 02:00:00' AND (valid_to IS NULL OR valid_to > '2024-07-01 02:00:00')
