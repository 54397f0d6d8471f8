-- Per run, epoch and split: mean of batch means beside row-weighted loss and accuracy.
WITH b AS (SELECT DISTINCT ON (run_id, epoch, split, shard, batch_id) * FROM train_batches)
SELECT run_id, epoch, split, CAST(count(*) AS BIGINT) AS n_batches, CAST(sum(n_rows) AS BIGINT) AS n_rows,
       avg(loss) AS loss, avg(correct::DOUBLE / n_rows) AS acc,
       sum(loss * n_rows) / sum(n_rows) AS loss_weighted, sum(correct)::DOUBLE / sum(n_rows) AS acc_weighted
FROM b GROUP BY run_id, epoch, split
