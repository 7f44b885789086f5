SELECT series_id, release_id, name AS release_name, title,
       row_number() OVER (PARTITION BY release_id ORDER BY series_id) AS position,
       (position + 999) // 1000 AS page_no
FROM series_catalog JOIN releases USING (release_id)
WHERE seasonal_adjustment = 'Not Seasonally Adjusted'
  AND series_id NOT IN (SELECT series_id FROM series_tags
      WHERE tag_name IN ('retired', 'provisional'))
