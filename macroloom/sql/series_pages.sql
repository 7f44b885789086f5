/* the page of each request out of table candidates, which pairs requests with catalogue rows */
SELECT request_id, series_id,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY if(descending, NULL, sort_value) NULLS LAST,
                    if(descending, sort_value, NULL) DESC NULLS LAST, series_id) AS position
FROM (SELECT *, CASE coalesce(p ->> 'order_by', 'series_id')
                    WHEN 'series_id' THEN [series_id]
                    WHEN 'title' THEN [title]
                    WHEN 'units' THEN [units]
                    WHEN 'frequency' THEN [frequency]
                    WHEN 'seasonal_adjustment' THEN [seasonal_adjustment]
                    WHEN 'realtime_start' THEN [CAST(realtime_start AS VARCHAR)]
                    WHEN 'realtime_end' THEN [CAST(realtime_end AS VARCHAR)]
                    WHEN 'observation_start' THEN [CAST(observation_start AS VARCHAR)]
                    WHEN 'observation_end' THEN [CAST(observation_end AS VARCHAR)]
                    WHEN 'last_updated' THEN [CAST({{instant: last_updated}} AS VARCHAR)]
                    WHEN 'popularity' THEN [CAST(popularity + 5000000000 AS VARCHAR)]
                    WHEN 'group_popularity' THEN [CAST(group_popularity + 5000000000 AS VARCHAR)]
                END AS known_order,
                known_order[1] AS sort_value
      FROM candidates LEFT JOIN {{tag_lists}} USING (series_id))
WHERE known_order IS NOT NULL AND {{sound_sorted_page}} AND {{text_or_absent: filter_value}}
  AND coalesce(p ->> 'filter_variable', 'units') IN ('frequency', 'units', 'seasonal_adjustment')
  AND coalesce((p ->> 'filter_value') = CASE p ->> 'filter_variable'
                                            WHEN 'frequency' THEN frequency
                                            WHEN 'units' THEN units
                                            WHEN 'seasonal_adjustment' THEN seasonal_adjustment
                                        END, true)
  AND {{passes_tags}}
QUALIFY {{on_page: 1000}}
