-- Filtered tokens replaced by their vocabulary index (term_id + 1), or 0 when unknown, in order.
WITH d AS ({FILTERED_DOCS}),
     v AS ({NEURAL_VOCABULARY}),
     pos AS (SELECT review_id, unnest(filtered) AS term, generate_subscripts(filtered, 1) AS i FROM d),
     enc AS (SELECT p.review_id, list(CAST(coalesce(v.term_id + 1, 0) AS INTEGER) ORDER BY p.i) AS ids
             FROM pos p LEFT JOIN v ON v.term = p.term GROUP BY p.review_id)
SELECT d.review_id, coalesce(enc.ids, []::INTEGER[]) AS token_ids FROM d LEFT JOIN enc USING (review_id)
