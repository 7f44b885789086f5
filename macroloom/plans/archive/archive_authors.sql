WITH credits AS {{credits}},
spellings AS (
    SELECT author_id, name_part, count(DISTINCT record_id) AS uses FROM credits GROUP BY ALL)
SELECT author_id,
       (SELECT name_part FROM spellings s
        WHERE s.author_id = credits.author_id AND name_part IS NOT NULL
        ORDER BY uses DESC, name_part LIMIT 1) AS author_name,
       count(DISTINCT record_id) AS record_count
FROM credits
GROUP BY author_id
