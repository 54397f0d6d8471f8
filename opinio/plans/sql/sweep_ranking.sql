-- Runs ranked within each sweep by best validation loss under early stopping (patience 3).
WITH s AS ({EARLY_STOPPING})
SELECT r.sweep_id, r.run_id, r.model, s.best_epoch, s.best_val_loss, s.stop_epoch,
       CAST(row_number() OVER (PARTITION BY r.sweep_id ORDER BY s.best_val_loss ASC NULLS LAST, r.run_id) AS INTEGER)
           AS rank_in_sweep
FROM training_runs r JOIN s USING (run_id)
