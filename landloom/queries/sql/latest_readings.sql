-- uses: stream_latest_readings
SELECT * FROM stream_latest_readings WHERE country = 'TH'
