-- Filtered white-space tokens of every current review: one row per review and token position.
WITH cur AS (SELECT review_id, reviewText AS t,
                    row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews),
     docs AS (SELECT review_id,
                     CASE WHEN t IS NULL THEN []::VARCHAR[]
                          WHEN t = '' THEN ['']
                          WHEN regexp_full_match(t, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
                          ELSE string_split_regex(regexp_replace(lower(t), '[ \t\n\x0B\f\r]+$', ''),
                                                  '[ \t\n\x0B\f\r]') END AS toks
              FROM cur WHERE rn = 1),
     tok AS (SELECT review_id, unnest(toks) AS term FROM docs)
SELECT review_id, term FROM tok WHERE lower(term) NOT IN ({STOP_WORDS})
