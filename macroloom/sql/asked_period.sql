/* a request's real-time period; an absent bound is $1 */
coalesce({{day: p ->> 'realtime_start'}}, CAST($1 AS DATE)) AS first_day,
coalesce({{day: p ->> 'realtime_end'}}, CAST($1 AS DATE)) AS last_day
