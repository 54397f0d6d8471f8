-- Reviews, distinct products and positives per reviewer over current rated reviews.
WITH cur AS (SELECT reviewerID, asin, overall,
                    row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews)
SELECT reviewerID, CAST(count(*) AS BIGINT) AS n_reviews, CAST(count(DISTINCT asin) AS BIGINT) AS n_products,
       CAST(count(*) FILTER (WHERE isnan(overall) OR overall >= 4) AS BIGINT) AS n_positive,
       (count(*) FILTER (WHERE isnan(overall) OR overall >= 4))::DOUBLE / count(*) AS positive_share
FROM cur WHERE rn = 1 AND overall IS NOT NULL GROUP BY reviewerID
