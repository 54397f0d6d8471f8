-- Raw count times ln((N + 1) / (df + 1)) for every review and vocabulary term in it.
WITH f AS ({FILTERED_TERMS}),
     stats AS (SELECT term, count(*) AS term_count, count(DISTINCT review_id) AS doc_freq FROM f GROUP BY term),
     vocab AS (SELECT term, row_number() OVER (ORDER BY term_count DESC, term) - 1 AS term_id, doc_freq
               FROM stats QUALIFY term_id < 10000),
     n AS (SELECT count(DISTINCT review_id) AS n FROM reviews),
     tf AS (SELECT review_id, term, count(*) AS tf FROM f GROUP BY review_id, term)
SELECT tf.review_id, CAST(vocab.term_id AS INTEGER) AS term_id,
       tf.tf * ln((n.n + 1.0) / (vocab.doc_freq + 1.0)) AS tfidf
FROM tf JOIN vocab USING (term) CROSS JOIN n
