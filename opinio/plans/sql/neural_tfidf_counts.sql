-- Counts and TF-IDF per review and vocabulary term.
WITH f AS ({FILTERED_TERMS}),
     v AS ({NEURAL_VOCABULARY}),
     n AS (SELECT count(DISTINCT review_id) AS n FROM reviews),
     tf AS (SELECT review_id, term, count(*) AS tf FROM f GROUP BY review_id, term)
SELECT tf.review_id, v.term_id, CAST(tf.tf AS BIGINT) AS tf, tf.tf * ln((n.n + 1.0) / (v.doc_freq + 1.0)) AS tfidf
FROM tf JOIN v USING (term) CROSS JOIN n
