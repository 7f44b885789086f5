SELECT *, CAST(released_on - obs_date AS INTEGER) AS lag_days FROM {{first_releases}}
