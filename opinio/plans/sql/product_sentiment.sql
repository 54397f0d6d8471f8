-- Positive share and mean non-NaN rating per product over current rated reviews.
WITH cur AS (SELECT asin, overall, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
             FROM reviews),
     per AS (SELECT asin, count(*) AS n_reviews,
                    count(*) FILTER (WHERE isnan(overall) OR overall >= 4) AS n_positive,
                    avg(overall) FILTER (WHERE NOT isnan(overall)) AS mean_rating
             FROM cur WHERE rn = 1 AND overall IS NOT NULL GROUP BY asin)
SELECT per.asin, p.title, CAST(n_reviews AS BIGINT) AS n_reviews, CAST(n_positive AS BIGINT) AS n_positive,
       n_positive::DOUBLE / n_reviews AS positive_share, mean_rating
FROM per LEFT JOIN products p ON p.asin = per.asin
