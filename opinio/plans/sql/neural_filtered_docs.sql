-- Every current review with its rating, 60/20/20 split and filtered white-space tokens.
WITH cur AS (SELECT review_id, reviewText AS t, overall,
                    row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews),
     docs AS (SELECT review_id, t, overall,
                     CASE WHEN t IS NULL THEN []::VARCHAR[]
                          WHEN t = '' THEN ['']
                          WHEN regexp_full_match(t, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
                          ELSE string_split_regex(regexp_replace(lower(t), '[ \t\n\x0B\f\r]+$', ''),
                                                  '[ \t\n\x0B\f\r]') END AS toks,
                     ('0x' || substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 8))::BIGINT % 10000 AS bucket
              FROM cur WHERE rn = 1)
SELECT review_id, t AS reviewText, overall,
       CASE WHEN bucket < 6000 THEN 'train' WHEN bucket < 8000 THEN 'val' ELSE 'test' END AS split,
       list_filter(toks, lambda x: lower(x) NOT IN ({STOP_WORDS})) AS filtered
FROM docs
