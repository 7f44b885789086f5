(coalesce(json_type(p, '$1'), 'NULL') IN ('NULL', 'VARCHAR'))
