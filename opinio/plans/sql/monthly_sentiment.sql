-- Positive share per UTC month of the review day over current rated reviews.
WITH cur AS (SELECT overall, unixReviewTime,
                    row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews)
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(count(*) FILTER (WHERE isnan(overall) OR overall >= 4) AS BIGINT) AS n_positive,
       (count(*) FILTER (WHERE isnan(overall) OR overall >= 4))::DOUBLE / count(*) AS positive_share
FROM cur WHERE rn = 1 AND overall IS NOT NULL GROUP BY 1
