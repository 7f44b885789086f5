FROM {{surprises}}
