SELECT series_id FROM series_catalog SEMI JOIN observations USING (series_id)
WHERE lower(frequency_short) = 'q'
