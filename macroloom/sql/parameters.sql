/* the non-null parameters of every request */
(SELECT request_id, service, given.key AS parameter, given.value AS value,
    given.value ->> '$' AS text,
        json_type(given.value) = 'VARCHAR' AS is_string,
        regexp_full_match(CAST(given.value AS VARCHAR), '-?\d+') AS is_integer
 FROM (SELECT DISTINCT * FROM request_log), json_each({{json_object: params}}) AS given
 WHERE json_type(given.value) <> 'NULL')
