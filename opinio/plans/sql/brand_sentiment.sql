-- Positive share per brand, brands trimmed of white space and lower-cased; blank brands form the null group.
WITH cur AS (SELECT asin, overall, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
             FROM reviews),
     rated AS (SELECT asin, overall FROM cur WHERE rn = 1 AND overall IS NOT NULL),
     keyed AS (SELECT r.asin, r.overall,
                      CASE WHEN regexp_replace(p.brand, '^\s+|\s+$', '', 'g') = '' THEN NULL
                           ELSE lower(regexp_replace(p.brand, '^\s+|\s+$', '', 'g')) END AS brand_key
               FROM rated r JOIN products p ON p.asin = r.asin)
SELECT brand_key, CAST(count(DISTINCT asin) AS BIGINT) AS n_products, CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(count(*) FILTER (WHERE isnan(overall) OR overall >= 4) AS BIGINT) AS n_positive,
       (count(*) FILTER (WHERE isnan(overall) OR overall >= 4))::DOUBLE / count(*) AS positive_share
FROM keyed GROUP BY brand_key
