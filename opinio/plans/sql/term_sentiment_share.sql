-- Positive share among labelled reviews containing each word-character term seen in at least 20.
WITH cur AS (SELECT review_id, reviewText AS t, overall,
                    row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews),
     terms AS (SELECT DISTINCT review_id, overall, unnest(regexp_extract_all(lower(coalesce(t, '')), '[a-z0-9_]+')) AS term
               FROM cur WHERE rn = 1 AND overall IS NOT NULL)
SELECT term, CAST(count(*) AS BIGINT) AS n_docs,
       CAST(count(*) FILTER (WHERE isnan(overall) OR overall >= 4) AS BIGINT) AS n_positive,
       (count(*) FILTER (WHERE isnan(overall) OR overall >= 4))::DOUBLE / count(*) AS positive_share
FROM terms WHERE lower(term) NOT IN ({STOP_WORDS}) GROUP BY term HAVING count(*) >= 20
