SELECT * EXCLUDE (fetched_at) FROM {{fetched_observations}}
