SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp") FROM air_readings
