-- White-space tokens of every current review without stop words.
WITH d AS ({FILTERED_DOCS})
SELECT review_id, filtered FROM d
