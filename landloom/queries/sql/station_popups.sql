-- uses: markers
WITH shown AS (
    SELECT *,
        [replace(replace(replace(coalesce(t, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
            FOR t IN [location, city, pollutant, unit]] AS texts,
        CASE
            WHEN value IS NULL OR isnan(value) THEN 'nan'
            WHEN isinf(value) THEN value::VARCHAR
            ELSE if(signbit(value), '-', '') || round(abs(value)::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR
        END AS number
    FROM latest_readings SEMI JOIN markers USING (location, city, latitude, longitude)
)
SELECT location, city, latitude, longitude,
    '<b>' || min(texts[1]) || '</b><br>' || min(texts[2]) || '<br>'
    || '<table border="1" cellspacing="0" cellpadding="3" style="margin-top:4px">'
    || '<tr><th>Pollutant</th><th>Value</th><th>Timestamp (UTC)</th></tr>'
    || string_agg(
        '<tr><td>' || texts[3] || '</td><td>' || number || ' ' || texts[4] || '</td><td>'
        || coalesce(strftime("timestamp", '%Y-%m-%d %H:%M:%S+00:00'), '') || '</td></tr>',
        '' ORDER BY pollutant NULLS LAST)
    || '</table>' AS popup
FROM shown
GROUP BY location, city, latitude, longitude
