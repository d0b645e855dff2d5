SELECT * REPLACE (make_timestamp(epoch_us(trained_at)) AS trained_at) FROM model_runs
