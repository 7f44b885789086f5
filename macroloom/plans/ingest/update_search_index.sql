WITH records AS {{newest_records}}
SELECT *, count(*) OVER (PARTITION BY word) AS series_count FROM {{postings}}
