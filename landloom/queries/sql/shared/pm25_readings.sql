-- uses: readings
SELECT *, value AS pm25 FROM readings WHERE pollutant = 'pm25'
