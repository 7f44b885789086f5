FROM {{monthly_growth}}
WHERE month_start BETWEEN DATE '2020-01-01' AND DATE '2024-12-01'
