-- Stop and best epochs per run under patience 3 on the mean-of-batch-means validation loss.
WITH b AS (SELECT DISTINCT ON (run_id, epoch, split, shard, batch_id) * FROM train_batches),
     m AS (SELECT run_id, epoch, max(model) AS model,
                  avg(loss) FILTER (WHERE split = 'val') AS val_loss FROM b GROUP BY run_id, epoch),
     h AS (SELECT *, CASE WHEN val_loss IS NULL OR isnan(val_loss) THEN NULL ELSE val_loss END AS num FROM m),
     i AS (SELECT *, num IS NOT NULL AND (min(num) OVER (PARTITION BY run_id ORDER BY epoch
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                                          OR num < min(num) OVER (PARTITION BY run_id ORDER BY epoch
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS improves FROM h),
     l AS (SELECT *, coalesce(max(CASE WHEN improves THEN epoch END) OVER (PARTITION BY run_id ORDER BY epoch
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_best FROM i),
     s AS (SELECT run_id, coalesce(min(epoch) FILTER (WHERE epoch - last_best >= 3), max(epoch)) AS stop_epoch
           FROM l GROUP BY run_id)
SELECT l.run_id, max(l.model) AS model,
       CAST(max(l.epoch) FILTER (WHERE l.improves AND l.epoch <= s.stop_epoch) AS INTEGER) AS best_epoch,
       arg_max(l.num, l.epoch) FILTER (WHERE l.improves AND l.epoch <= s.stop_epoch) AS best_val_loss,
       CAST(s.stop_epoch AS INTEGER) AS stop_epoch
FROM l JOIN s USING (run_id) GROUP BY l.run_id, s.stop_epoch
