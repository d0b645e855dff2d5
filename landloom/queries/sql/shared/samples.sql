-- uses: indexed(labelled_spectra)
SELECT *, ('0x' || md5(point_id || '_split_42')[:13])::BIGINT / 2 ^ 52 AS random_value,
    if(random_value < 0.7e0, 'train', 'test') AS split
FROM labelled_spectra_indexed
WHERE isfinite(COLUMNS('^(b\d+|ndvi|evi|ndwi|ndbi)$'))
