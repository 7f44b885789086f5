SELECT * EXCLUDE (endpoint, update_text) FROM {{fetched_series}}
