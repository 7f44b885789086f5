/* invalid parameters of the maps and archive services */
(SELECT request_id, parameter, service, if(right_type, 'value', 'type') AS violation
 FROM (SELECT *, if(parameter IN ('limit', 'page'), is_integer, is_string) AS right_type,
              CASE WHEN service = 'archive' THEN CASE
                       WHEN parameter IN ('limit', 'page') THEN text NOT LIKE '-%'
                       WHEN parameter = 'format' THEN text = 'json'
                       WHEN parameter = 'role' THEN text IN (
                           'creator', 'contributor', 'editor', 'repository', 'uncertain', 'subject')
                   END
                   WHEN service <> 'maps' THEN NULL
                   WHEN parameter IN ('api_key', 'series_group', 'units') THEN true
                   WHEN parameter IN ('date', 'start_date') THEN {{day: text}} IS NOT NULL
                   WHEN parameter = 'series_id' THEN regexp_full_match(text, '[\pL\pN]+')
                   WHEN parameter = 'file_type' THEN text = 'json'
                   WHEN parameter IN ('shape', 'region_type') THEN text IN (
                       'bea', 'msa', 'frb', 'necta', 'state', 'country', 'county', 'censusregion',
                       'censusdivision')
                   WHEN parameter = 'season' THEN text IN ('NSA', 'SA', 'SSA', 'SAAR', 'NSAAR')
                   WHEN parameter = 'aggregation_method' THEN text IN ('avg', 'sum', 'eop')
                   WHEN parameter = 'transformation' THEN text IN (
                       'lin', 'chg', 'ch1', 'pch', 'pc1', 'pca', 'cch', 'cca', 'log')
              END AS right_value
       FROM {{parameters}})
 WHERE right_value IS NOT NULL AND NOT (right_type AND right_value))
