-- Linear-path label of every current review: 1 from four stars (NaN included), else 0.
WITH cur AS (SELECT review_id, overall, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
             FROM reviews)
SELECT review_id, overall,
       CAST(CASE WHEN overall IS NOT NULL AND (isnan(overall) OR overall >= 4) THEN 1 ELSE 0 END AS DOUBLE) AS label
FROM cur WHERE rn = 1
