/* a JSON value if it is a boolean */
(CASE WHEN json_type($1) = 'BOOLEAN' THEN TRY_CAST($1 AS BOOLEAN) END)
