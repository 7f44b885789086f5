FROM {{merged_catalog}}
