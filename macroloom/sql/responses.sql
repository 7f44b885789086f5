/* the answered responses of a kind, with their payload as body */
(SELECT *, {{json_object: payload}} AS body
 FROM (SELECT DISTINCT * FROM api_responses WHERE kind = '$1' AND http_status = 200))
