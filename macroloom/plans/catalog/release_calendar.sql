SELECT * FROM {{calendar}}
