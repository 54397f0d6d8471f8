-- Vocabulary terms numbered from 1, keeping 0 for padding and unknown terms.
WITH v AS ({NEURAL_VOCABULARY})
SELECT term, term_id + 1 AS token_id FROM v
