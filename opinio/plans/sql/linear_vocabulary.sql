-- Up to 262,144 most frequent word-character terms without stop words, ties by term.
WITH w AS ({WORD_TOKENS}),
     f AS (SELECT review_id, unnest(tokens) AS term FROM w),
     kept AS (SELECT * FROM f WHERE lower(term) NOT IN ({STOP_WORDS})),
     stats AS (SELECT term, count(*) AS term_count, count(DISTINCT review_id) AS doc_freq FROM kept GROUP BY term)
SELECT term, CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_id,
       CAST(term_count AS BIGINT) AS term_count, CAST(doc_freq AS BIGINT) AS doc_freq
FROM stats QUALIFY term_id < 262144
