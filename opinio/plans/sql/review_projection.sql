-- Current reviews reduced to id, text and rating.
WITH cur AS (SELECT review_id, reviewText, overall,
                    row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews)
SELECT review_id, reviewText, overall FROM cur WHERE rn = 1
