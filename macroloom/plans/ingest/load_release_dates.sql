WITH fetched AS (
    SELECT {{integer: entry -> 'release_id'}} AS listed_id,
           {{day: entry ->> 'date'}} AS release_date,
           entry ->> 'release_name' AS name, response_id, position
    FROM {{entries: release_dates}}
    QUALIFY bool_and(listed_id IS NOT NULL AND release_date IS NOT NULL)
        OVER (PARTITION BY response_id))
SELECT listed_id AS release_id, release_date,
       last(name ORDER BY response_id, position) FILTER (name IS NOT NULL) AS release_name,
       count(DISTINCT response_id) AS response_count
FROM fetched
GROUP BY listed_id, release_date
