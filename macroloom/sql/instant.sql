/* text with a UTC offset as a UTC timestamp */
(CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ')
      THEN TRY_CAST(left($1, 19) AS TIMESTAMP)
      WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d[+-](0\d|1[0-8])')
      THEN TRY_CAST(left($1, 19) AS TIMESTAMP) - to_hours(TRY_CAST(right($1, 3) AS INTEGER)) END)
