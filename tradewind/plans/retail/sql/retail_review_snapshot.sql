-- The versions that three snapshot runs leave of every review.
WITH runs AS (
    SELECT *, unnest(['2024-03-01', '2024-10-01', '2025-07-01']::TIMESTAMP[]) AS run_time,
           (review_score, review_comment_message) AS content
    FROM retail_reviews
),
seen AS (
    FROM runs WHERE loaded_at <= run_time
    QUALIFY row_number() OVER (PARTITION BY review_id, run_time ORDER BY loaded_at DESC) = 1
),
opened AS (FROM seen QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY review_id ORDER BY run_time))
SELECT * EXCLUDE (loaded_at, run_time, content),
       md5(review_id || '|' || strftime(run_time, '%Y-%m-%d %H:%M:%S.%g')) AS scd_id, run_time AS updated_at,
       run_time AS valid_from, lead(run_time) OVER (PARTITION BY review_id ORDER BY run_time) AS valid_to
FROM opened
