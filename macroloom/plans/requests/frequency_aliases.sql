SELECT code, calendar_alias, count(*) AS request_count
FROM (SELECT lower(text) AS code FROM {{parameters}} WHERE parameter = 'frequency' AND is_string)
LEFT JOIN (VALUES ('d', 'D'), ('w', 'W'), ('m', 'M'), ('q', 'Q'), ('a', 'Y'), ('sa', '2Q'),
                  ('bw', '2W'), ('bwew', '2W-WED'), ('bwem', '2W-MON'), ('wef', 'W-FRI'),
                  ('weth', 'W-THU'), ('wew', 'W-WED'), ('wetu', 'W-TUE'), ('wem', 'W-MON'),
                  ('wesu', 'W-SUN'), ('wesa', 'W-SAT')) AS known(code, calendar_alias) USING (code)
GROUP BY code, calendar_alias
