-- Linear-path labels: as the neural ones, but a missing rating is negative.
WITH cur AS (SELECT review_id, reviewText, overall,
                    row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
             FROM reviews)
SELECT review_id, reviewText, overall,
       CAST(CASE WHEN overall IS NOT NULL AND (isnan(overall) OR overall >= 4) THEN 1 ELSE 0 END AS DOUBLE) AS label
FROM cur WHERE rn = 1
