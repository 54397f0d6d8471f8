-- Texts found in two splits, per pair of splits; null, empty and blank texts skipped.
WITH d AS ({FILTERED_DOCS}),
     kept AS (SELECT reviewText, split FROM d
              WHERE reviewText IS NOT NULL AND reviewText <> '' AND NOT regexp_full_match(reviewText, '[ \t\n\x0B\f\r]+')),
     per AS (SELECT reviewText, count(*) FILTER (WHERE split = 'train') AS n_train,
                    count(*) FILTER (WHERE split = 'val') AS n_val, count(*) FILTER (WHERE split = 'test') AS n_test
             FROM kept GROUP BY reviewText),
     pairs AS (SELECT * FROM (VALUES ('test', 'train'), ('test', 'val'), ('train', 'val')) AS p(split_a, split_b)),
     flags AS (SELECT p.split_a, p.split_b,
                      CASE p.split_a WHEN 'test' THEN n_test ELSE n_train END AS na,
                      CASE p.split_b WHEN 'train' THEN n_train ELSE n_val END AS nb
               FROM per CROSS JOIN pairs p)
SELECT p.split_a, p.split_b,
       CAST(coalesce(count(*) FILTER (WHERE na > 0 AND nb > 0), 0) AS BIGINT) AS n_shared_texts,
       CAST(coalesce(sum(na + nb) FILTER (WHERE na > 0 AND nb > 0), 0) AS BIGINT) AS n_reviews_affected
FROM pairs p LEFT JOIN flags f ON f.split_a = p.split_a AND f.split_b = p.split_b
GROUP BY p.split_a, p.split_b
