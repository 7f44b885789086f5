/* text as a moment without a zone */
(CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d')
      THEN TRY_CAST($1 AS TIMESTAMP) END)
