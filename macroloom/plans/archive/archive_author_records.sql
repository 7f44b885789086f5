WITH credits AS {{credits}},
names AS (
    SELECT author_id, name_part AS author_name
    FROM credits
    WHERE name_part IS NOT NULL
    GROUP BY author_id, name_part
    QUALIFY row_number() OVER (
        PARTITION BY author_id ORDER BY count(DISTINCT record_id) DESC, name_part) = 1)
SELECT author_id, name_role, record_id, author_name,
       count(*) OVER (PARTITION BY author_id, name_role) AS role_records, title
FROM (SELECT DISTINCT * EXCLUDE (name_part) FROM credits) LEFT JOIN names USING (author_id)
