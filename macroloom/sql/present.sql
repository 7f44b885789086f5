/* a JSON value unless it is null */
(CASE WHEN json_type($1) <> 'NULL' THEN $1 END)
