-- Lower-cased white-space tokens of every current review.
WITH cur AS (SELECT review_id, reviewText AS t,
                    row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews)
SELECT review_id,
       CASE WHEN t IS NULL THEN []::VARCHAR[]
            WHEN t = '' THEN ['']
            WHEN regexp_full_match(t, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(lower(t), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens
FROM cur WHERE rn = 1
