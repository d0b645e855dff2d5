SELECT *,
    try_cast(floor((lon - 100.45e0) / (10 / 111319.49e0)) AS INT) AS px,
    try_cast(floor((14.45e0 - lat) / (10 / 111319.49e0)) AS INT) AS py
FROM survey_points
