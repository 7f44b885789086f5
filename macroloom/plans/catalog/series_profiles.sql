SELECT series_id, release_id, r.name AS release_name,
       coalesce(list_sort(list_distinct([s.name FOR s IN sources])), []) AS source_names,
       coalesce(known_ids, []) AS category_ids, coalesce(tags, []) AS tag_names, series_group
FROM series_catalog
LEFT JOIN releases r USING (release_id)
LEFT JOIN (SELECT series_id, list_sort(list(DISTINCT category_id)) AS known_ids
           FROM series_categories JOIN categories USING (category_id)
           GROUP BY series_id) USING (series_id)
LEFT JOIN {{tag_lists}} USING (series_id)
LEFT JOIN (SELECT series_id, arg_max(series_group, row_id) AS series_group
           FROM regional_values
           GROUP BY series_id) USING (series_id)
