-- Neural-path labels: 1 from four stars (NaN included), 0 below, null without a rating.
WITH cur AS (SELECT review_id, overall, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
             FROM reviews)
SELECT review_id, overall,
       CAST(CASE WHEN overall IS NULL THEN NULL WHEN isnan(overall) OR overall >= 4 THEN 1 ELSE 0 END AS FLOAT) AS label
FROM cur WHERE rn = 1
