-- Long-form TF-IDF of every current review with its neural label.
WITH t AS ({NEURAL_TFIDF_COUNTS}),
     d AS ({FILTERED_DOCS})
SELECT t.review_id,
       CAST(CASE WHEN d.overall IS NULL THEN NULL WHEN isnan(d.overall) OR d.overall >= 4 THEN 1 ELSE 0 END AS FLOAT) AS label,
       t.term_id, t.tf, t.tfidf
FROM t JOIN d USING (review_id)
