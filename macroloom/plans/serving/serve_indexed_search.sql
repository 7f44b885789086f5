WITH records AS {{newest_records}},
asked AS (
    SELECT *, {{asked_period: NULL}}, coalesce(p ->> 'order_by', 'search_rank') AS order_by
    FROM {{requests: /series/search}}
    WHERE coalesce(p ->> 'search_type', 'full_text') = 'full_text'
      AND {{text_or_absent: search_text}} AND {{sound_sorted_page}} AND {{sound_period}}
      AND {{text_or_absent: filter_value}}
      AND coalesce(p ->> 'filter_variable', 'units')
          IN ('frequency', 'units', 'seasonal_adjustment')),
hits AS (
    SELECT request_id, series_id, CAST(count(*) AS INTEGER) AS matched_words
    FROM (SELECT request_id, unnest({{words: p ->> 'search_text'}}) AS word FROM asked)
    JOIN {{postings}} USING (word)
    GROUP BY request_id, series_id),
candidates AS (
    SELECT request_id, series_id, matched_words, skipped, page_size,
           coalesce(p ->> 'sort_order', if(order_by = 'search_rank', 'desc', 'asc')) = 'desc'
               AS downward,
           CASE order_by
               WHEN 'search_rank' THEN [CAST(matched_words + 5000000000 AS VARCHAR)
                                        || coalesce(popularity + 5000000000, 0)]
               WHEN 'series_id' THEN [series_id]
               WHEN 'title' THEN [title]
               WHEN 'units' THEN [units]
               WHEN 'frequency' THEN [frequency]
               WHEN 'seasonal_adjustment' THEN [seasonal_adjustment]
               WHEN 'realtime_start' THEN [CAST(realtime_start AS VARCHAR)]
               WHEN 'realtime_end' THEN [CAST(realtime_end AS VARCHAR)]
               WHEN 'observation_start' THEN [CAST(observation_start AS VARCHAR)]
               WHEN 'observation_end' THEN [CAST(observation_end AS VARCHAR)]
               WHEN 'last_updated' THEN [CAST(last_updated AS VARCHAR)]
               WHEN 'popularity' THEN [CAST(popularity + 5000000000 AS VARCHAR)]
               WHEN 'group_popularity' THEN [CAST(group_popularity + 5000000000 AS VARCHAR)]
           END AS known_order
    FROM hits JOIN asked USING (request_id) JOIN records USING (series_id)
    LEFT JOIN {{tag_lists}} USING (series_id)
    WHERE known_order IS NOT NULL AND {{valid_in_period}} AND {{passes_tags}}
      AND coalesce((p ->> 'filter_value') = CASE p ->> 'filter_variable'
                                                WHEN 'frequency' THEN frequency
                                                WHEN 'units' THEN units
                                                WHEN 'seasonal_adjustment' THEN seasonal_adjustment
                                            END, true))
SELECT request_id, series_id, matched_words,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY if(downward, NULL, known_order[1]) NULLS LAST,
                    if(downward, known_order[1], NULL) DESC NULLS LAST, series_id) AS position
FROM candidates
QUALIFY {{on_page: 1000}}
