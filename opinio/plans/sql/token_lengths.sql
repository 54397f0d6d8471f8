-- Filtered token counts per split: empty, truncated at 128, mean and largest.
WITH d AS ({FILTERED_DOCS})
SELECT split, CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(count(*) FILTER (WHERE len(filtered) = 0) AS BIGINT) AS n_empty,
       CAST(count(*) FILTER (WHERE len(filtered) > 128) AS BIGINT) AS n_truncated,
       avg(len(filtered)) AS mean_tokens, CAST(max(len(filtered)) AS BIGINT) AS max_tokens
FROM d GROUP BY split
