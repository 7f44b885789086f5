/* the ids of monthly series */
(SELECT series_id FROM series_catalog WHERE lower(frequency_short) = 'm')
