-- uses: banded(trailing_pm25)
SELECT country, location, hour_start, reading_count, hourly_mean, hours_present, rolling_mean, label
FROM trailing_pm25_banded
