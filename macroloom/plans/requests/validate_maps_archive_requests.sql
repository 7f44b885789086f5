SELECT * FROM {{maps_archive_violations}}
