/* unknown option codes of the main service */
(SELECT request_id, parameter, if(right_type, 'value', 'type') AS violation
 FROM (SELECT *, if(parameter = 'output_type', is_integer, is_string) AS right_type
     FROM {{parameters}})
 JOIN (VALUES ('output_type', '1 2 3 4'),
              ('format', 'json'),
              ('file_type', 'json'),
              ('sort_order', 'asc desc'),
              ('filter_variable', 'frequency units seasonal_adjustment'),
              ('aggregation_method', 'avg sum eop'),
              ('search_type', 'full_text series_id'),
              ('season', 'seasonally_adjusted not_seasonally_adjusted'),
              ('units', 'lin chg ch1 pch pc1 pca cch cca log'),
              ('frequency', 'd w bw m q sa a wef weth wew wetu wem wesu wesa bwew bwem'),
              ('order_by', 'series_id title units frequency seasonal_adjustment realtime_start '
                           || 'realtime_end last_updated observation_start observation_end '
                           || 'popularity group_popularity series_count created name release_id '
                           || 'press_release group_id search_rank')
      ) AS allowed(parameter, codes) USING (parameter)
 WHERE service = 'main' AND NOT (right_type AND list_contains(split(codes, ' '), text)))
