-- Each review as its latest load has it.
FROM retail_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
