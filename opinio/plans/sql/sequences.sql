-- Labelled reviews with their 60/20/20 split and 128 vocabulary indices.
WITH e AS ({ENCODED_TOKENS}),
     d AS ({FILTERED_DOCS})
SELECT d.review_id, d.split,
       CAST(CASE WHEN isnan(d.overall) OR d.overall >= 4 THEN 1 ELSE 0 END AS FLOAT) AS label,
       list_resize(e.token_ids[1:128], 128, 0) AS token_ids
FROM d JOIN e USING (review_id) WHERE d.overall IS NOT NULL
