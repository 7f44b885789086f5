/* a JSON value if it is an integer */
(CASE WHEN json_type($1) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST($1 AS BIGINT) END)
