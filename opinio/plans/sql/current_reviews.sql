-- Current version of every review: the row with the latest ingested_at per review_id.
SELECT review_id, reviewerID, asin, reviewerName, helpful, reviewText, overall, summary,
       unixReviewTime, reviewTime, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews)
WHERE rn = 1
