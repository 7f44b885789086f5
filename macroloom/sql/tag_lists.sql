/* the distinct tags of each series as a list */
(SELECT series_id, list_sort(list(DISTINCT tag_name)) AS tags FROM series_tags GROUP BY series_id)
