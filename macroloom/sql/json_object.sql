/* text as JSON if it is an object */
(CASE WHEN regexp_matches($1, '^\s*[{]') THEN TRY_CAST($1 AS JSON) END)
