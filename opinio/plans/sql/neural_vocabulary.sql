-- The 10,000 most frequent filtered terms, ties by term, numbered from 0.
WITH f AS ({FILTERED_TERMS}),
     stats AS (SELECT term, count(*) AS term_count, count(DISTINCT review_id) AS doc_freq FROM f GROUP BY term)
SELECT term, CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_id,
       CAST(term_count AS BIGINT) AS term_count, CAST(doc_freq AS BIGINT) AS doc_freq
FROM stats QUALIFY term_id < 10000
