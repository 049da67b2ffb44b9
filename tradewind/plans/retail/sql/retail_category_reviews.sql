-- Review scores per category.
SELECT category, count(*) AS review_count, count(*) FILTER (review_score <= 2) AS low_reviews,
       count(nullif(review_comment_message, '')) AS commented_reviews, avg(review_score) AS avg_review_score
FROM (SELECT DISTINCT order_id, category FROM {{categorized_items}}) JOIN {{current_reviews}} USING (order_id)
WHERE review_score BETWEEN 1 AND 5 GROUP BY category
