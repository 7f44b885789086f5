/* the distinct lower-cased words of a text */
list_distinct([lower(word) FOR word IN regexp_extract_all($1, '[\pL\pN]+')])
