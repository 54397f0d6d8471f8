-- Epochs trained, best epoch and the last trained epoch's metrics per run.
WITH s AS ({EARLY_STOPPING}),
     h AS ({TRAINING_HISTORY})
SELECT s.run_id, s.model, s.stop_epoch AS epochs_trained, s.best_epoch,
       h.train_loss, h.train_acc, h.val_loss, h.val_acc
FROM s LEFT JOIN h ON h.run_id = s.run_id AND h.epoch = s.stop_epoch
