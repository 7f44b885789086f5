/* the label of the period of frequency $1 that holds obs_date */
CAST(CASE $1
    WHEN 'm' THEN date_trunc('month', obs_date)
    WHEN 'q' THEN date_trunc('quarter', obs_date)
    WHEN 'sa' THEN make_date(year(obs_date), if(month(obs_date) < 7, 1, 7), 1)
    WHEN 'a' THEN date_trunc('year', obs_date)
    WHEN 'wem' THEN obs_date + CAST((8 - isodow(obs_date)) % 7 AS INTEGER)
    WHEN 'wetu' THEN obs_date + CAST((9 - isodow(obs_date)) % 7 AS INTEGER)
    WHEN 'wew' THEN obs_date + CAST((10 - isodow(obs_date)) % 7 AS INTEGER)
    WHEN 'weth' THEN obs_date + CAST((11 - isodow(obs_date)) % 7 AS INTEGER)
    WHEN 'wef' THEN obs_date + CAST((12 - isodow(obs_date)) % 7 AS INTEGER)
    WHEN 'wesa' THEN obs_date + CAST((13 - isodow(obs_date)) % 7 AS INTEGER)
    WHEN 'wesu' THEN obs_date + CAST(7 - isodow(obs_date) AS INTEGER)
    WHEN 'w' THEN obs_date + CAST(7 - isodow(obs_date) AS INTEGER)
    WHEN 'bw' THEN DATE '1994-01-02' + 14 * CAST(ceil((obs_date - DATE '1994-01-02') / 14) AS INT)
    WHEN 'bwem' THEN DATE '1994-01-03' + 14 * CAST(ceil((obs_date - DATE '1994-01-03') / 14) AS INT)
    WHEN 'bwew' THEN DATE '1994-01-05' + 14 * CAST(ceil((obs_date - DATE '1994-01-05') / 14) AS INT)
    ELSE obs_date
END AS DATE)
