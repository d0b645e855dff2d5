-- uses: observations
SELECT * FROM observations WHERE px BETWEEN 0 AND 2225 AND py BETWEEN 0 AND 2225
