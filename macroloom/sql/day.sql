/* text as a calendar day */
(CASE WHEN regexp_full_match($1, '[0-9]{4}-[0-9][0-9]?-[0-9][0-9]?') AND ($1) NOT LIKE '0000%'
      THEN TRY_CAST(($1) AS DATE) END)
