-- Counts of review texts and ratings that break tokenisers and labels.
WITH cur AS (SELECT reviewText AS t, overall,
                    row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews)
SELECT CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(count(*) FILTER (WHERE t IS NULL) AS BIGINT) AS n_null_text,
       CAST(count(*) FILTER (WHERE t = '') AS BIGINT) AS n_empty,
       CAST(count(*) FILTER (WHERE t <> '' AND regexp_full_match(t, '[ \t\n\x0B\f\r]+')) AS BIGINT) AS n_blank,
       CAST(count(*) FILTER (WHERE regexp_matches(t, '[^\x00-\x7F]')) AS BIGINT) AS n_non_ascii,
       CAST(count(*) FILTER (WHERE length(t) > 10000) AS BIGINT) AS n_long,
       CAST(count(*) FILTER (WHERE overall IS NULL) AS BIGINT) AS n_null_rating,
       CAST(count(*) FILTER (WHERE isnan(overall)) AS BIGINT) AS n_nan_rating
FROM cur WHERE rn = 1
