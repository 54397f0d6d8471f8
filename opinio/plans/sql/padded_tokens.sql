-- The first 128 vocabulary indices of every current review, right-padded with 0.
WITH e AS ({ENCODED_TOKENS})
SELECT review_id, list_resize(token_ids[1:128], 128, 0) AS seq FROM e
