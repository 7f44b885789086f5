SELECT * FROM {{code_violations}}
