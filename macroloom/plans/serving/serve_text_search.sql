WITH asked AS (
    SELECT request_id, skipped, page_size, unnest({{words: p ->> 'search_text'}}) AS word
    FROM {{requests: /series/search}}
    WHERE coalesce(p ->> 'search_type', 'full_text') = 'full_text'
      AND {{text_or_absent: search_text}} AND {{sound_page}}),
hits AS (
    SELECT request_id, skipped, page_size, series_id, popularity,
           CAST(count(*) AS INTEGER) AS matched_words
    FROM asked
    JOIN (SELECT series_id, popularity, unnest({{words: title}}) AS word FROM series_catalog)
        USING (word)
    GROUP BY ALL)
SELECT request_id, series_id, matched_words,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY matched_words DESC, popularity DESC NULLS LAST, series_id)
                              AS position
FROM hits
QUALIFY {{on_page: 1000}}
