-- Runs of ASCII word characters of the lower-cased text of every current review.
WITH cur AS (SELECT review_id, reviewText AS t,
                    row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews)
SELECT review_id, regexp_extract_all(lower(coalesce(t, '')), '[a-z0-9_]+') AS tokens FROM cur WHERE rn = 1
