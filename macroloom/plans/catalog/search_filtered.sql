SELECT series_id,
       CAST(row_number() OVER (ORDER BY matched_words DESC, popularity DESC NULLS LAST, series_id)
            AS INTEGER) AS position,
       matched_words, title, popularity
FROM (SELECT *, CAST(len(list_intersect({{words: title}}, ['timber', 'price', 'index'])) AS INTEGER)
                    AS matched_words
      FROM series_catalog JOIN {{tag_lists}} USING (series_id))
WHERE matched_words > 0 AND frequency = 'Monthly'
  AND list_contains(tags, 'nsa') AND NOT list_contains(tags, 'retired')
QUALIFY position <= 1000
