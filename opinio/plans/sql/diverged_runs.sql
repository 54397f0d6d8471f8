-- Runs with a NaN batch loss: first such epoch, diverged and total batch counts.
WITH b AS (SELECT DISTINCT ON (run_id, epoch, split, shard, batch_id) * FROM train_batches)
SELECT run_id, max(model) AS model, CAST(min(epoch) FILTER (WHERE isnan(loss)) AS INTEGER) AS first_epoch,
       CAST(count(*) FILTER (WHERE isnan(loss)) AS BIGINT) AS n_diverged, CAST(count(*) AS BIGINT) AS n_batches
FROM b GROUP BY run_id HAVING count(*) FILTER (WHERE isnan(loss)) > 0
