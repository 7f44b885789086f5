SELECT * FROM {{format_violations}}
