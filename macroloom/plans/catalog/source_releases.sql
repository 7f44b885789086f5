SELECT source_id, release_id, name AS source_name, link AS source_link, release_name,
       (SELECT count(*) FROM series_catalog c WHERE c.release_id = e.release_id) AS series_count,
       CAST(dense_rank() OVER (PARTITION BY source_id ORDER BY release_id) AS INTEGER) AS position
FROM {{source_entries}} e
QUALIFY place = min(place) OVER (PARTITION BY source_id, release_id)
