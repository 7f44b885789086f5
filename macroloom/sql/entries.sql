/* one row per entry of the list that is named like the kind */
(SELECT r.* EXCLUDE (payload, body), entry, CAST(place AS INTEGER) AS position
 FROM {{responses: $1}} r,
      unnest(json_extract(body, '$.$1[*]')) WITH ORDINALITY AS listed(entry, place))
