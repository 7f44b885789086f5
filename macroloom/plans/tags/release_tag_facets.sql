SELECT release_id, group_id, tag_name, count(DISTINCT series_id) AS series_count,
       CASE WHEN tag_name NOT IN ('monthly', 'nsa')
            THEN count(DISTINCT series_id) FILTER (list_has_all(tags, ['monthly', 'nsa']))
       END AS related_count,
       max(t.popularity) AS popularity
FROM series_tags t
JOIN {{tag_lists}} USING (series_id)
JOIN series_catalog USING (series_id)
JOIN releases USING (release_id)
GROUP BY release_id, group_id, tag_name
