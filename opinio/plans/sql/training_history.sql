-- Per run and epoch: train and validation loss and accuracy as means of batch means.
WITH b AS (SELECT DISTINCT ON (run_id, epoch, split, shard, batch_id) * FROM train_batches),
     m AS (SELECT run_id, epoch, split, avg(loss) AS loss, avg(correct::DOUBLE / n_rows) AS acc
           FROM b GROUP BY run_id, epoch, split),
     models AS (SELECT run_id, max(model) AS model FROM b GROUP BY run_id),
     epochs AS (SELECT DISTINCT run_id, epoch FROM m)
SELECT e.run_id, models.model, e.epoch, t.loss AS train_loss, t.acc AS train_acc, v.loss AS val_loss, v.acc AS val_acc
FROM epochs e JOIN models USING (run_id)
LEFT JOIN m t ON t.run_id = e.run_id AND t.epoch = e.epoch AND t.split = 'train'
LEFT JOIN m v ON v.run_id = e.run_id AND v.epoch = e.epoch AND v.split = 'val'
