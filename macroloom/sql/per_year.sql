/* periods in a year of a plain frequency */
(CASE $1 WHEN 'd' THEN 260 WHEN 'w' THEN 52 WHEN 'bw' THEN 26 WHEN 'm' THEN 12 WHEN 'q' THEN 4
         WHEN 'sa' THEN 2 WHEN 'a' THEN 1 END)
