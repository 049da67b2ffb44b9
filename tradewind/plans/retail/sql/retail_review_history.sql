-- Every version of every review, with the span for which it held.
WITH loads AS (SELECT DISTINCT *, (review_score, review_comment_message) AS content FROM retail_reviews),
opened AS (FROM loads QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY review_id ORDER BY loaded_at))
SELECT review_id, review_score, review_comment_message, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY review_id ORDER BY loaded_at) AS valid_to
FROM opened
