/* the requests of table asked with the series of their category or release */
(SELECT request_id, series_id
 FROM asked JOIN series_categories ON category_id = {{integer: p -> 'category_id'}}
 WHERE endpoint LIKE '/category/%'
 UNION
 SELECT request_id, series_id
 FROM asked JOIN series_catalog ON release_id = {{integer: p -> 'release_id'}}
 WHERE endpoint LIKE '/release/%')
