-- Reviews, labelled reviews and positives per split, with class shares.
WITH d AS ({FILTERED_DOCS}),
     s AS (SELECT split, count(*) AS n_reviews, count(overall) AS n_labelled,
                  count(*) FILTER (WHERE isnan(overall) OR overall >= 4) AS n_positive FROM d GROUP BY split)
SELECT split, CAST(n_reviews AS BIGINT) AS n_reviews, CAST(n_labelled AS BIGINT) AS n_labelled,
       CAST(n_positive AS BIGINT) AS n_positive,
       CASE WHEN n_labelled = 0 THEN NULL ELSE n_positive::DOUBLE / n_labelled END AS positive_share,
       CASE WHEN n_labelled = 0 THEN NULL
            ELSE greatest(n_positive::DOUBLE / n_labelled, 1 - n_positive::DOUBLE / n_labelled) END AS majority_share
FROM s
