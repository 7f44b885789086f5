SELECT * EXCLUDE (position, place) FROM {{bulk_observations}}
