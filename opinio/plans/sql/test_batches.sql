-- Fixed evaluation batches of 32 for the labelled 'test' rows of the 60/20/20 split, one shard.
WITH d AS ({FILTERED_DOCS})
SELECT review_id, 0 AS shard, CAST(floor((row_number() OVER (ORDER BY review_id) - 1) / 32) AS INTEGER) AS batch_id
FROM d WHERE split = 'test' AND overall IS NOT NULL
