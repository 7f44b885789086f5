SELECT * FROM {{group_directory}}
