-- uses: hourly_pm25
SELECT h.*, count(*)::INT AS hours_present, avg(w.hourly_mean) AS rolling_mean, round(avg(w.hourly_mean), 6) AS pm25
FROM hourly_pm25 h
JOIN hourly_pm25 w
    ON h.country = w.country AND h.location = w.location
    AND w.hour_start BETWEEN h.hour_start - INTERVAL 23 HOUR AND h.hour_start
GROUP BY h.country, h.location, h.hour_start, h.reading_count, h.hourly_mean
