-- Per split: filtered tokens and the share unknown to the vocabulary fitted on 'train'.
WITH d AS ({FILTERED_DOCS}),
     v AS ({TRAIN_VOCABULARY}),
     tok AS (SELECT split, unnest(filtered) AS term FROM d),
     counted AS (SELECT t.split, count(*) AS n_tokens, count(*) FILTER (WHERE v.term IS NULL) AS n_unknown
                 FROM tok t LEFT JOIN v ON v.term = t.term GROUP BY t.split),
     reviews_per AS (SELECT split, count(*) AS n_reviews FROM d GROUP BY split)
SELECT r.split, CAST(r.n_reviews AS BIGINT) AS n_reviews, CAST(coalesce(c.n_tokens, 0) AS BIGINT) AS n_tokens,
       CAST(coalesce(c.n_unknown, 0) AS BIGINT) AS n_unknown,
       CASE WHEN coalesce(c.n_tokens, 0) = 0 THEN NULL ELSE c.n_unknown::DOUBLE / c.n_tokens END AS oov_rate
FROM reviews_per r LEFT JOIN counted c USING (split)
