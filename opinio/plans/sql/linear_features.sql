-- Long-form TF-IDF of the word-character terms over the linear vocabulary.
WITH w AS ({WORD_TOKENS}),
     f AS (SELECT review_id, unnest(tokens) AS term FROM w),
     kept AS (SELECT * FROM f WHERE lower(term) NOT IN ({STOP_WORDS})),
     v AS ({LINEAR_VOCABULARY}),
     n AS (SELECT count(DISTINCT review_id) AS n FROM reviews),
     tf AS (SELECT review_id, term, count(*) AS tf FROM kept GROUP BY review_id, term)
SELECT tf.review_id, v.term_id, CAST(tf.tf AS BIGINT) AS tf, tf.tf * ln((n.n + 1.0) / (v.doc_freq + 1.0)) AS tfidf
FROM tf JOIN v USING (term) CROSS JOIN n
