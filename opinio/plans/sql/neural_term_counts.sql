-- Occurrences of each vocabulary term in each current review.
WITH f AS ({FILTERED_TERMS}),
     v AS ({NEURAL_VOCABULARY})
SELECT f.review_id, v.term_id, CAST(count(*) AS BIGINT) AS tf FROM f JOIN v USING (term) GROUP BY f.review_id, v.term_id
