/* the requests of table asked with the series whose title has a word of their search */
(SELECT DISTINCT request_id, series_id
 FROM (SELECT request_id, unnest({{words: p ->> 'series_search_text'}}) AS word
       FROM asked WHERE endpoint LIKE '/series/search/%')
 JOIN (SELECT series_id, unnest({{words: title}}) AS word FROM series_catalog) USING (word))
