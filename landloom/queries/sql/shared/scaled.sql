SELECT * EXCLUDE (b2, b3, b4, b8, b11, b12), COLUMNS('^b\d+$') * 1e-4 FROM $input
