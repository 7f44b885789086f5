SELECT * FROM {{tag_directory}}
