-- Document frequency and ln((N + 1) / (df + 1)) of each term of the 10,000-term vocabulary.
WITH v AS ({NEURAL_VOCABULARY}),
     n AS (SELECT count(DISTINCT review_id) AS n FROM reviews)
SELECT term_id, doc_freq AS df, ln((n.n + 1.0) / (doc_freq + 1.0)) AS idf FROM v CROSS JOIN n
