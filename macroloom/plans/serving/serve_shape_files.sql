SELECT request_id, region_shapes.*
FROM {{requests: /shapes/file}} JOIN region_shapes ON region_type = (p ->> 'shape')
WHERE region_type IN ('bea', 'msa', 'frb', 'necta', 'state', 'country', 'county', 'censusregion',
                      'censusdivision')
